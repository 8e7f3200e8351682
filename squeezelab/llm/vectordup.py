"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of at least c is a distance of at most r = sqrt(2 - 2c). Pivots divide the space
into cells, each vector's home being that of its nearest pivot. By the triangle inequality a vector
within r of another one's cell lies within r of the plane between the two pivots, so each vector also
visits the cells of earlier pivots that it may have partners in. Every pair then meets in exactly one
cell, where one of the two is at home. The cells are joined independently, large ones in blocks.

Inside a cell only the vectors at home look for partners, and only among those whose distance to the
pivot differs from their own by at most r, which the triangle inequality demands of every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.llm.components import components
from squeezelab.sources.sinks import stage

#: Vectors in one block of a cell; two blocks are compared at a time.
BLOCK = 2000

#: Vectors that look for partners together, and vectors among which each pivot is chosen.
_STRIP, _CANDIDATES = 128, 32


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = 16) -> DataFrame:
    """Link the vectors of equal label whose cosine is at least `cosine`, and group what is linked.

    `vectors` has `vec_id`, `embedding` (array of floats) and `label`; other columns are ignored. Returns
    one row per input row: `vec_id`, `n_links` (other vectors linked directly), `component_id` (smallest
    id reachable through links, its own included) and `kept` (it is that smallest id).

    Cosines are computed in double precision. A vector that is null, zero, or holds a null or
    non-finite number links with nothing, nor does one with a null label or id, or one of another
    length. Rows that repeat a `vec_id` are different vectors that share a component. Equal vectors are
    compared once, however many there are.
    """
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    classes = stage(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
    )
    candidates = classes.orderBy(F.xxhash64("embedding"), "id").limit(pivots * _CANDIDATES).select("embedding").collect()
    links = stage(_links(classes, _far_apart([np.array(r[0]) for r in candidates], pivots), cosine))
    group = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id", "class").agg(F.sum("n_links").alias("n_links"))
    found = (
        classes.withColumn("class", F.xxhash64("label", "embedding"))
        .join(counts, ["id", "class"], "left")
        .join(group.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.where(usable)
        .join(found, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .unionByName(
            rows.where(~F.coalesce(usable, F.lit(False))).select(
                "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
            )
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _far_apart(vectors: list[np.ndarray], count: int) -> list[np.ndarray]:
    """Unit vectors, each the farthest from those before it; another length is farther than anything.

    Near copies would make poor pivots: most vectors lie close to the plane between them.
    """
    units = [v / np.linalg.norm(v) for v in vectors]
    gap, chosen = np.full(len(units), np.inf), []
    while len(chosen) < count and gap.any():
        chosen.append(units[int(gap.argmax())])
        gap = np.minimum(gap, [np.linalg.norm(u - chosen[-1]) if len(u) == len(chosen[-1]) else np.inf for u in units])
    return chosen


def partner_ranges(near: np.ndarray, home: np.ndarray, reach: float) -> Iterator[tuple[slice, slice]]:
    """Strips of the positions in `home`, each with the stretch of all vectors that it can have partners in.

    `near` holds the distances to the pivot in ascending order.
    """
    for start in range(0, len(home), _STRIP):
        strip = home[start : start + _STRIP]
        low, high = np.searchsorted(near, near[strip[0]] - reach), np.searchsorted(near, near[strip[-1]] + reach, side="right")
        yield slice(start, start + len(strip)), slice(int(low), int(high))


def _links(classes: DataFrame, pivots: list[np.ndarray], cosine: float) -> DataFrame:
    """`id`, `class`, `n_links` within one pair of blocks, and `root`, the smallest id linked there."""
    reach = float(np.sqrt(max(2 - 2 * cosine, 0.0))) + 1e-6

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            homes, cells = [], []
            for vector in frame["embedding"]:
                same = [k for k, p in enumerate(pivots) if len(p) == len(vector)]
                if not same:
                    homes.append(-1)
                    cells.append([-1])
                    continue
                points = np.array([pivots[k] for k in same])
                unit = vector / np.linalg.norm(vector)
                square = ((points - unit) ** 2).sum(axis=1)
                own = int(square.argmin())
                between = np.linalg.norm(points - points[own], axis=1)
                near = square - square[own] <= 2 * reach * between
                homes.append(same[own])
                cells.append([same[own], *(same[k] for k in np.flatnonzero(near[:own]))])
            yield frame.assign(home=homes, cells=cells)

    placed = classes.mapInPandas(place, classes.schema.simpleString()[7:-1].replace(":", " ") + ", home int, cells array<int>")
    members = stage(
        placed.select(
            "id", "n", "label", F.xxhash64("label", "embedding").alias("class"), "embedding", "home",
            F.size("embedding").alias("width"), F.explode("cells").alias("cell"),
        )
    )
    key = ["label", "width", "cell"]
    blocks = members.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.col("class"), F.col("blocks")).cast("int")
    met = (
        members.join(blocks, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("own", "other"))
        .withColumn("second", F.greatest("own", "other"))
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["id", "class"], ignore_index=True)
        x = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        cell = int(frame["cell"].iloc[0])
        near = np.linalg.norm(x - pivots[cell], axis=1) if cell >= 0 else np.zeros(len(x))
        # `order` holds positions by id, so that the smallest of them stands for the smallest id.
        order = np.argsort(near, kind="stable")
        x, near = x[order], near[order]
        n, side = frame["n"].to_numpy()[order], frame["own"].to_numpy()[order]
        at_home = (frame["home"] == frame["cell"]).to_numpy()[order]
        home = np.flatnonzero(at_home)
        linked = np.zeros((len(home), len(x)), dtype=bool)
        for strip, stretch in partner_ranges(near, home, reach):
            linked[strip, stretch] = x[home[strip]] @ x[stretch].T >= cosine
        if frame["first"].iloc[0] != frame["second"].iloc[0]:
            linked &= side[home][:, None] != side
        linked[np.arange(len(home)), home] = False
        links = np.where(at_home, 0, n[home] @ linked)
        links[home] = linked @ n
        a, b = np.nonzero(linked)
        a, b = order[home[a]], order[b]
        root = np.arange(len(frame))
        while len(a):
            low = root.copy()
            np.minimum.at(low, a, root[b])
            np.minimum.at(low, b, root[a])
            if (low == root).all():
                break
            root = low
        some, ids = order[links > 0], frame["id"].to_numpy()
        return pd.DataFrame({"id": ids[some], "class": frame["class"].to_numpy()[some], "n_links": links[links > 0], "root": ids[root[some]]})

    return met.groupBy(*key, "first", "second").applyInPandas(compare, "id long, class long, n_links long, root long")
