"""Near-duplicate documents: bottom-k sketches propose pairs, full shingle sets confirm them.

Every text becomes the set of its word shingles under one hash function, and the k smallest hashes
are its sketch. Three neighbouring values among the first of them form the key of an inverted list. Two sets with a
similarity of 0.8 or more agree on such a run with near certainty (a miss needs about 1 pair in 10^9
at exactly 0.8), while unrelated texts that share a few common shingles hardly ever do.

Equal sets are one class from the start, so thousands of exact copies cost as much as one text. In
each list the members are first paired with a single one of them, its pivot: the text that shares most
with others, which in a group of edited copies is the original or close to it. Lists with the same pivot
form one cell. Only members that the first pairs leave outside a cell's largest component are then compared
with the rest of the cell, once a pair however many lists it shares, and on the whole sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.llm.components import components
from squeezelab.llm.textarrays import mix, portions, shingle_sets
from squeezelab.sources.sinks import stage

SKETCH_SIZE = 256
#: The inverted lists are made from this many of the smallest hashes.
LISTED = 64
RUN = 3
#: An estimate may fall this far below the wanted similarity before a pair is given up: five standard
#: deviations or more, for the listed part and for the whole sketch.
LISTED_SLACK = 0.25
SLACK = 0.15
#: The same for small sets that their sketches hold completely, where only a hash collision can mislead.
EXACT_SLACK = 0.02
#: Members that are compared with as many others at a time; larger cells are cut into such blocks.
BLOCK = 1000


def sketches(docs: DataFrame, width: int, size: int = SKETCH_SIZE) -> DataFrame:
    """Shingle count, 128-bit set fingerprint and bottom-k sketch of each row's text.

    `docs` has `doc_id` and `text`. The sketch holds the upper 32 bits of the `size` smallest hashes
    in ascending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                counts, first, second, kept = [], [], [], []
                for s in shingle_sets(part.column("text"), width):
                    counts.append(len(s))
                    first.append(mix(s).sum(dtype=np.uint64))
                    second.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                    kept.append(((s[:size] >> np.uint64(32)).astype(np.int64) - (1 << 31)).astype(np.int32))
                bounds = np.concatenate(([0], np.cumsum([len(k) for k in kept]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts, pa.int64()),
                        pa.array(np.array(first, np.uint64).view(np.int64)),
                        pa.array(np.array(second, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<int>"
    )


def inverted_lists(sets: DataFrame) -> DataFrame:
    """Each set (`id`, `n_shingles`, `sketch`) in all inverted lists it belongs to: columns `id`, `key`.

    The keys are runs of three neighbouring values. Sets of 4 and 5 shingles can be similar enough
    without a common run, when the extra shingle lies in the middle; they also have their subsets of four.
    """
    last = F.least(F.size("sketch"), F.lit(LISTED)) - RUN
    starts = sets.where("n_shingles > 4").select("id", "sketch", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    runs = starts.select("id", F.xxhash64(*(F.get("sketch", F.col("i") + j) for j in range(RUN))).alias("key"))
    subsets = F.transform(F.sequence(F.lit(0), F.lit(4)), lambda i: F.xxhash64(F.filter("sketch", lambda _, j: j != i)))
    fours = F.when(F.col("n_shingles") == 4, F.array(F.xxhash64("sketch"))).otherwise(subsets)
    return runs.unionByName(sets.where("n_shingles IN (4, 5)").select("id", F.explode(fours).alias("key")))


def estimate(a: Column, b: Column, size: int) -> Column:
    """Similarity of two sets from their sketches: the share of the union's sketch that both hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets have a similarity of at least `percent` / 100."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text_a", "text_b"):
                sets = zip(shingle_sets(part.column("text_a"), width), shingle_sets(part.column("text_b"), width))
                shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
                good = pa.array([100 * both >= percent * (total - both) for both, total in shared], pa.bool_())
                yield part.select(["a", "b"]).filter(good)

    pairs = stage(pairs)
    paired = stage(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    text = docs.select("doc_id", "text").join(paired, "doc_id", "left_semi")
    sided = pairs.join(text.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(
        text.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"
    )
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose word shingle sets are similar, directly or through others.

    `docs` has `doc_id` and `text`; other columns are ignored. A set holds the distinct runs of
    `width` words of the whole text, A-Z read as a-z; a text with fewer words has its whole sequence.
    Returns `doc_id`, `n_shingles`, `component_id` (smallest id reachable through links, its own
    included) and `kept` (it is that smallest id), one row per input row.

    Texts that are null, empty or without words link with nothing. Rows that repeat a `doc_id` are one
    document. A null `doc_id` stays unlinked, with a null `component_id`, and is kept.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100: the inverted lists find pairs from a similarity of 0.8")
    every = stage(sketches(docs, width))
    sets = stage(
        every.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("least"))
        .select("set_a", "set_b", "n_shingles", F.col("least.doc_id").alias("id"), F.col("least.sketch").alias("sketch"))
    )
    short = F.slice("sketch", 1, LISTED)
    listed = inverted_lists(sets)
    shared = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage(listed.join(shared, "key"))

    central = members.groupBy("id").agg(F.sum("n").alias("weight"))
    weighed = members.select("key", "id").join(central, "id")
    pivots = weighed.groupBy("key").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
    cells = stage(
        members.select("key", "id")
        .join(pivots.select("key", (-F.col("top.minus")).alias("pivot")), "key")
        .groupBy("pivot", "id")
        .agg(F.count(F.lit(1)).alias("lists"))
    )
    first = (
        cells.where("id != pivot")
        .groupBy("id")
        .agg(F.max(F.struct("lists", (-F.col("pivot")).alias("minus"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.minus")).alias("b"))
    )
    group = components(confirmed(_likely(first, sets.select("id", short.alias("sketch")), percent), docs, width, percent))

    across = stage(_across(cells, group, sets, percent))
    nearest = stage(
        across.groupBy("label_a", "label_b").agg(F.max(F.struct("likeness", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    )
    group = _joined(group, confirmed(nearest, docs, width, percent))
    label = group.withColumnRenamed("component", "now")
    left = (
        across.join(label.withColumnsRenamed({"node": "a", "now": "now_a"}), "a", "left")
        .join(label.withColumnsRenamed({"node": "b", "now": "now_b"}), "b", "left")
        .where(F.coalesce("now_a", "a") != F.coalesce("now_b", "b"))
        .select("a", "b")
        .join(nearest, ["a", "b"], "left_anti")
    )
    group = _joined(group, confirmed(left, docs, width, percent))

    classes = sets.join(group.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return (
        every.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classes, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _likely(pairs: DataFrame, sketch: DataFrame, percent: int) -> DataFrame:
    """The pairs whose listed hashes do not rule out the wanted similarity."""
    return (
        pairs.join(sketch.withColumnsRenamed({"id": "a", "sketch": "sketch_a"}), "a")
        .join(sketch.withColumnsRenamed({"id": "b", "sketch": "sketch_b"}), "b")
        .where(estimate(F.col("sketch_a"), F.col("sketch_b"), LISTED) >= percent / 100 - LISTED_SLACK)
        .select("a", "b")
    )


def _joined(group: DataFrame, links: DataFrame) -> DataFrame:
    """The components of `group` after more links."""
    return components(group.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def _across(cells: DataFrame, group: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs `a`, `b` of one cell in different components that may be similar, with both labels and their `likeness`.

    The members outside a cell's largest component meet all others, a block of each at a time, so that
    no task holds a whole cell.
    """
    labelled = stage(
        cells.join(group.withColumnRenamed("node", "id"), "id", "left").select(
            "pivot", "id", F.coalesce("component", "id").alias("label")
        )
    )
    mixed = (
        labelled.groupBy("pivot", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pivot")
        .agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("main"))
        .where("all > main.n")
        .select(
            "pivot",
            F.col("main.label").alias("main"),
            F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("rows"),
            F.ceil(F.col("all") / BLOCK).cast("int").alias("columns"),
        )
    )
    placed = stage(labelled.join(mixed, "pivot").join(sets.select("id", "sketch", "n_shingles"), "id"))

    def block(side: str, other: str) -> list[Column]:
        own = F.pmod(F.xxhash64("id"), side).cast("int").alias(side)
        return [own, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)]

    values = ["id", "label", "main", "n_shingles", "sketch"]
    outside = placed.where("label != main").select("pivot", *block("rows", "columns"), *values)
    everyone = placed.select("pivot", *block("columns", "rows"), *values)
    by = ["pivot", "rows", "columns"]
    return (
        outside.groupBy(*by)
        .cogroup(everyone.groupBy(*by))
        .applyInArrow(
            lambda left, right: _compare(left, right, percent),
            "a long, b long, label_a long, label_b long, likeness double",
        )
        .distinct()
    )


def _compare(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """The pairs between two blocks of a cell whose sketches do not rule out the wanted similarity.

    Where small sets show for certain that a text is linked with a component, that one pair stands for
    all its pairs with the component.
    """
    sketches_a, sketches_b = (t.column("sketch").combine_chunks() for t in (left, right))
    lengths = sketches_b.value_lengths().to_numpy()
    values = np.concatenate([sketches_a.flatten().to_numpy(), sketches_b.flatten().to_numpy()])
    distinct, codes = np.unique(values, return_inverse=True)
    end = len(distinct)
    starts = np.concatenate(([0], np.cumsum(sketches_a.value_lengths().to_numpy())))
    grid = np.full((len(right), SKETCH_SIZE), end + 1)
    grid[np.arange(SKETCH_SIZE) < lengths[:, None]] = codes[starts[-1] :]

    ids_a, labels_a, sizes_a = (left.column(c).to_numpy() for c in ("id", "label", "n_shingles"))
    ids, labels, sizes, main = (right.column(c).to_numpy() for c in ("id", "label", "n_shingles", "main"))
    reach_b = np.where(sizes > SKETCH_SIZE, grid[:, -1], end)
    found = []
    for i, (label, size) in enumerate(zip(labels_a, sizes_a)):
        near = (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)) & (labels != label)
        at = np.flatnonzero(near & ((labels == main) | (label < labels)))
        own = codes[starts[i] : starts[i + 1]]
        held = np.zeros(end + 2, dtype=bool)
        held[own] = True
        reach = np.minimum(reach_b[at], own[-1] if size > SKETCH_SIZE else end)
        inside = grid[at] <= reach[:, None]
        both = (held[grid[at]] & inside).sum(axis=1)
        likeness = both / (inside.sum(axis=1) + np.searchsorted(own, reach, side="right") - both)
        exact = reach == end
        good = likeness >= percent / 100 - np.where(exact, EXACT_SLACK, SLACK)
        certain = np.flatnonzero(exact & (likeness >= min(percent / 100 + EXACT_SLACK, 1)))
        linked, one = np.unique(labels[at[certain]], return_index=True)
        good &= ~np.isin(labels[at], linked)
        good[certain[one]] = True
        found.append((np.full(good.sum(), i), at[good], likeness[good]))
    x, y, likeness = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    pairs = [np.minimum(ids_a[x], ids[y]), np.maximum(ids_a[x], ids[y])]
    pairs += [np.minimum(labels_a[x], labels[y]), np.maximum(labels_a[x], labels[y])]
    return pa.table([*pairs, likeness.astype(np.float64)], names=["a", "b", "label_a", "label_b", "likeness"])
