"""Word language model by deleted interpolation, learned from and applied to whole corpora.

The probability of a word mixes three estimates: its share of what follows the previous word, its share
of all words, and one equal share for every word there could be. How much each counts depends on how
often the previous word was seen, in buckets of powers of two, and is learned by
expectation-maximisation on a tenth of the training text whose own counts are deleted for that.

Every word and every pair of words is counted, so both tables grow with the corpus and stay distributed.
Each task gets the most frequent words and pairs, at most `WORDS_AT_HAND` and `PAIRS_AT_HAND`; the counts of
all others are looked up where they lie. Pairs are sorted by their hash and cut into parts by its first
bits. A part, a task's questions to it and the sums that come of them are rows of packed arrays, so that looking up a
pair costs about ten bytes and no row of its own. Hashes are as long as the corpus needs: for any size, one in two million pairs
that were never seen is taken for one that was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.llm.textarrays import LOWER_ASCII, byte_range_hashes, portions, text_bytes, word_spans
from squeezelab.sources.sinks import stage

WORDS_AT_HAND = 2_000_000
PAIRS_AT_HAND = 2_000_000
BUCKETS = 40
END = np.uint64(0x5BD1E995C0FFEE11)
_BINS = 8  # per factor of two, for held-out estimates
_TOGETHER = 250_000  # tokens that are counted or asked for at once
_SUMS_TOGETHER = 500_000  # sums that a task adds to before it hands them on
_PORTION_BYTES = 1 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_TABLE, _QUESTION, _RESULT = range(3)
_MESSAGE = "part int, kind int, block long, keys binary, rows binary, factors binary"
_SUMS = "block long, keys binary, rows binary, factors binary"
_BLOCK = 13  # bits of a row number that tell the rows of one block of sums apart


@dataclass
class NgramModel:
    """Counts and mixture weights. `rare_words` (`word`, `n`) and `pairs` (`part`, `keys`, `counts`) stay in Spark.

    The arrays hold the frequent words and pairs, sorted by hash; `all_words` and `all_pairs` tell whether that is everything.
    """

    rare_words: DataFrame
    pairs: DataFrame
    bits: int
    width: int
    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    all_words: bool
    common: np.ndarray
    common_counts: np.ndarray
    all_pairs: bool
    weights: np.ndarray

    def __getstate__(self) -> dict:
        """What tasks get: everything but the distributed tables."""
        return {**self.__dict__, "rare_words": None, "pairs": None}


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows one after another, each row followed by the end token, and the rows' bounds."""
    data, bounds = text_bytes(part.column("text"))
    data = LOWER_ASCII[data]
    starts, ends, first = word_spans(data, bounds)
    return np.insert(byte_range_hashes(data, starts, ends), first[1:], END), first + np.arange(len(first))


def _find(table: np.ndarray, counts: np.ndarray, whole: bool, values: np.ndarray) -> np.ndarray:
    """The count of each value by a sorted table; one that is not there has none if the table is whole, else -1."""
    missing = 0 if whole else -1
    if not len(table):
        return np.full(len(values), missing)
    order = np.argsort(values)
    ordered = values[order]
    at = np.minimum(np.searchsorted(table, ordered), len(table) - 1)
    out = np.empty(len(values), np.int64)
    out[order] = np.where(table[at] == ordered, counts[at].astype(np.int64), missing)
    return out


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.empty(0, int)


def _counted(values: np.ndarray, names: list[str], *extra) -> pa.RecordBatch:
    values = np.sort(values)
    heads = _runs(values)
    n = np.diff(np.append(heads, len(values)))
    columns = [pa.array(values[heads].view(np.int64)), pa.array(n)]
    return pa.RecordBatch.from_arrays(columns + [pa.array(np.full(len(n), x)) for x in extra], names=names)


def _before(words: np.ndarray) -> np.ndarray:
    """The token before each one. A text begins after an end token."""
    return np.concatenate((np.array([END]), words[:-1]))


def _pairs(before: np.ndarray, words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of `width` bits of both tokens in their order."""
    return (before * _PAIR + words) >> np.uint64(64 - width)


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: those that are mostly zero compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _packed_rows(rows: np.ndarray) -> bytes:
    """Numbers as distances from the least one, in as few bytes as these take."""
    low = rows.min()
    return np.int64(low).tobytes() + _packed(_narrow(rows - low))


def _unpacked_rows(data: bytes, n: int) -> np.ndarray:
    kind = np.dtype(f"u{(len(data) - 8) // n}")
    return _unpacked(data[8:], kind).astype(np.int64) + np.frombuffer(data[:8], np.int64)


def _packed_factors(factors: np.ndarray) -> bytes:
    """Numbers above 0 in three bytes each, exact to one part in a million; those under 2^-63 of the largest read as that."""
    bits = factors.astype(np.float32).view(np.uint32).astype(np.int64)
    low = max(int(bits.max() >> 23) - 63, 0)
    steps = np.clip((bits - (low << 23) + 16) >> 5, 0, (1 << 24) - 1).astype(np.uint32)
    return bytes([low]) + _packed(steps)[: 3 * len(steps)]


def _unpacked_factors(data: bytes) -> np.ndarray:
    steps = _unpacked(data[1:] + bytes(len(data) // 3), np.uint32)
    return ((steps << np.uint32(5)) + np.uint32(data[0] << 23)).view(np.float32).astype(float)


def _by_part(keys: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
    """The parts that sorted keys fall into by their bits above `shift`, each with its range."""
    parts = (keys >> np.uint64(shift)).astype(np.int64)
    heads = _runs(parts)
    for a, b in zip(heads, np.append(heads[1:], len(keys))):
        yield int(parts[a]), slice(a, b)


def _together(batches: Iterator[pa.RecordBatch], tokens_together: int = _TOGETHER) -> Iterator[list[pa.RecordBatch]]:
    """Portions of text in groups of about so many tokens."""
    group, size = [], 0
    for batch in batches:
        for part in portions(batch, "text", limit=_PORTION_BYTES):
            group.append(part)
            size += part.column("text").nbytes
            if size >= 6 * tokens_together:
                yield group
                group, size = [], 0
    if group:
        yield group


def _count_pairs(docs: DataFrame, bits: int, width: int) -> DataFrame:
    """Every pair of words in `docs`, in parts: `part`, sorted `keys` and `counts`.

    `other_keys` and `other_counts` are for the pairs of deleted text alone: how often they stand in the rest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(batches, 2 * _TOGETHER):
            keys, held = [], []
            for part in group:
                words, bounds = tokens(part)
                keys.append(_pairs(_before(words), words, width))
                held.append(np.repeat(part.column("deleted").to_numpy(zero_copy_only=False), np.diff(bounds)))
            keys, held = np.concatenate(keys), np.concatenate(held)
            for side in (False, True):
                own = np.sort(keys[held == side])
                heads = _runs(own)
                n = np.diff(np.append(heads, len(own)))
                own = own[heads]
                rows = [(p, _packed_keys(own[at]), _packed(n[at]), side) for p, at in _by_part(own, width - bits)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.bool_()))],
                        names=["part", "keys", "counts", "deleted"],
                    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(batch.column(c) for c in ("part", "keys", "counts", "deleted"))))
        for part, rows in groupby(each, lambda row: row[0].as_py()):
            found = [(_unpacked_keys(k.as_py()), _unpacked(n.as_py(), np.int64), d.as_py()) for _, k, n, d in rows]
            keys = np.concatenate([k for k, _, _ in found])
            order = np.argsort(keys, kind="stable")
            heads = _runs(keys[order])
            n = np.add.reduceat(np.concatenate([n for _, n, _ in found])[order], heads)
            others = np.add.reduceat(np.concatenate([n * (not d) for _, n, d in found])[order], heads)
            keys, both = keys[order][heads], (others > 0) & (others < n)
            blobs = (_packed_keys(keys), _packed(n), _packed_keys(keys[both]), _packed(others[both]))
            columns = [pa.array([part], pa.int32()), *(pa.array([b], pa.binary()) for b in blobs)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "keys", "counts", "other_keys", "other_counts"])

    counted = docs.mapInArrow(count, "part int, keys binary, counts binary, deleted boolean")
    parts = counted.repartition("part").sortWithinPartitions("part")
    return stage(parts.mapInArrow(add, "part int, keys binary, counts binary, other_keys binary, other_counts binary"))


def _least(levels: DataFrame, most: int) -> int:
    """The lowest power of two that at most `most` entries reach, from the number `n` of entries at each `level`."""
    least, room = 1 << 62, most
    found = {r["level"]: r["n"] for r in levels.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    for level in range(61, -1, -1):
        room -= found.get(level, 0)
        if room < 0:
            break
        least = 1 << level
    return least


def _frequent_pairs(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted keys of the pairs that each task gets, their counts, and whether these are all."""

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column("counts"):
                n = np.bincount(np.log2(_unpacked(counts.as_py(), np.int64)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["level", "n"])

    least = _least(pairs.select("counts").mapInArrow(levels, "level long, n long"), PAIRS_AT_HAND)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                n = _unpacked(counts.as_py(), np.int64)
                columns = (_unpacked_keys(keys.as_py()).view(np.int64), n)
                yield pa.RecordBatch.from_arrays([pa.array(c[n >= least]) for c in columns], names=["key", "n"])

    found = pairs.mapInArrow(pick, "key long, n long").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], _narrow(found["n"].to_numpy()[order]), least == 1


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def fit_ngrams(docs: DataFrame, deleted: Column) -> NgramModel:
    """Learn from every row of `docs` (`doc_id`, `text`); rows where `deleted` holds set the mixture weights.

    A null or empty text is one end token. An empty table gives a model that knows no word.
    """
    docs = docs.select("doc_id", "text", F.coalesce(deleted, F.lit(False)).alias("deleted"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", limit=_PORTION_BYTES):
                words, bounds = tokens(part)
                held = np.repeat(part.column("deleted").to_numpy(zero_copy_only=False), np.diff(bounds))
                for side in (False, True):
                    yield _counted(words[held == side], ["word", "n", "deleted"], side)

    each = docs.select("text", "deleted").mapInArrow(count_words, "word long, n long, deleted boolean")
    unigrams = stage(
        each.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("deleted"), F.col("n")).otherwise(0)).alias("held"))
    )
    total, distinct, held_total = unigrams.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum("held"), F.lit(0))
    ).first()
    least = _least(unigrams.select(F.floor(F.log2("n")).alias("level"), F.lit(1).alias("n")), WORDS_AT_HAND)
    frequent = unigrams.where(F.col("n") >= least).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    words, counts, held = hashes[order], frequent["n"].to_numpy()[order], frequent["held"].to_numpy()[order]

    bits = min(max(9, (total >> 20).bit_length()), 24)
    width = min(total.bit_length() + 21, 64)
    pairs = _count_pairs(docs.select("text", "deleted"), bits, width)

    def model(rare_words, counts, pairs, total, weights) -> NgramModel:
        return NgramModel(
            rare_words, pairs, bits, width, total, distinct, words, _narrow(counts), least == 1, *_frequent_pairs(pairs), weights
        )

    start = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    rare_words = unigrams.where(F.col("n") < least)
    rest = rare_words.select("word", (F.col("n") - F.col("held")).alias("n"))
    other_pairs = pairs.select("part", F.col("other_keys").alias("keys"), F.col("other_counts").alias("counts"))
    weights = _mixture(docs.where("deleted"), model(rest, counts - held, other_pairs, total - held_total, start))
    return model(rare_words.select("word", "n"), counts, pairs.select("part", "keys", "counts"), total, weights)


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.minimum(np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, 0), BUCKETS - 1)


def _messages(rows: list[dict]) -> pa.RecordBatch:
    kinds = (("part", pa.int32()), ("kind", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("rows", pa.binary()), ("factors", pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], t) for c, t in kinds], names=[c for c, _ in kinds])


def _sums(row: np.ndarray, values: list[np.ndarray], bits: int, ids: np.ndarray | None = None) -> pa.RecordBatch:
    """`values` added up by `row`, and `ids` (number and whether there is one) in the rows' order, as messages by block."""
    if ids is None and len(row):
        low = int(row.min())
        if int(row.max()) - low < 4 * len(row):
            n = np.bincount(row - low)
            at, rows = row - low, np.flatnonzero(n) + low
            sums = [np.bincount(at, weights=v)[rows - low] for v in values]
        else:
            rows, at = np.unique(row, return_inverse=True)
            sums = [np.bincount(at, weights=v) for v in values]
    else:
        rows, sums = row, values
    found = []
    for block, at in _by_part(rows.astype(np.uint64), _BLOCK):
        kept = [_packed(v[at] if len(sums) > 1 else v[at].astype(np.float32)) for v in sums]
        found.append(
            {
                "part": block % (1 << bits),
                "kind": _RESULT,
                "block": block,
                "keys": _packed((rows[at] - (block << _BLOCK)).astype(np.uint16)),
                "rows": None if ids is None else _packed(ids[0][at]) + ids[1][at].tobytes(),
                "factors": b"".join(kept),
            }
        )
    return _messages(found)


def _totals(sums: DataFrame) -> DataFrame:
    """One row for each row number in the packed sums: `row`, `doc_id`, `n_tokens`, `n_known`, `base_score`, `score`.

    The last column also takes the sums that came without the others.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total, ids, has_id, there = None, None, None, None, None

        def rows() -> pa.RecordBatch:
            at = np.flatnonzero(there)
            columns = [pa.array(at + (block << _BLOCK)), pa.array(ids[at], mask=~has_id[at])]
            columns += [pa.array(np.rint(total[i][at]).astype(np.int64)) for i in (0, 1)] + [pa.array(total[i][at]) for i in (2, 3)]
            return pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "n_known", "base_score", "score"])

        for batch in batches:
            for of, keys, own, values in zip(*(batch.column(c).to_pylist() for c in ("block", "keys", "rows", "factors"))):
                if of != block:
                    if block is not None:
                        yield rows()
                    size = 1 << _BLOCK
                    block, total, ids = of, np.zeros((4, size)), np.zeros(size, np.int64)
                    has_id, there = np.zeros(size, bool), np.zeros(size, bool)
                at = _unpacked(keys, np.uint16)
                there[at] = True
                if own is not None:
                    ids[at], has_id[at] = _unpacked(own[: 8 * len(at)], np.int64), np.frombuffer(own[8 * len(at) :], bool)
                elif len(values) == 4 * len(at):
                    total[3][at] += _unpacked(values, np.float32)
                else:
                    for i in range(4):
                        total[i][at] += _unpacked(values[8 * len(at) * i : 8 * len(at) * (i + 1)], np.float64)
        if block is not None:
            yield rows()

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double"
    return sums.repartition("block").sortWithinPartitions("block").mapInArrow(add, schema)


def _sums_over_tokens(docs: DataFrame, m: NgramModel, sent: Broadcast, begin: Callable, end: Callable) -> DataFrame:
    """Sums over all tokens of `docs` from the counts of each one, its previous word and both as a pair.

    `sent` is the model `m` as tasks get it.

    `begin(row, seen, count)` gets the count of the previous word and of the word itself. It returns four values to add up
    or None, a number to sum by and a factor for each token; `end(rows, products)` makes of these numbers and of the factors times
    the pairs' counts the rows and values of the last sum. The result is that of `_totals`, with each row of `docs` among its rows.
    """
    bits, width = m.bits, m.width

    def ask(row: np.ndarray, pair: np.ndarray, seen: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Finish the tokens whose pair is at hand, and put the others' questions to the parts."""
        m = sent.value
        values, to, factor = begin(row, seen, count)
        if values is not None:
            yield _sums(row, values, bits)
        n = _find(m.common, m.common_counts, m.all_pairs, pair)
        n = np.where((seen > 0) & (count > 0), n, 0)
        known = n >= 0
        rows, value = end(to[known], factor[known] * n[known])
        yield _sums(rows, [value], bits)
        order = np.flatnonzero(~known)
        order = order[np.argsort(pair[order])]
        pair, to, factor = pair[order], to[order].astype(np.int64), factor[order]
        yield _messages(
            [
                {"part": p, "kind": _QUESTION, "keys": _packed_keys(pair[at]), "rows": _packed_rows(to[at]), "factors": _packed_factors(factor[at])}
                for p, at in _by_part(pair, width - bits)
            ]
        )

    def known_words(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        m = sent.value
        words, bounds = tokens(part)
        count = _find(m.words, m.counts, m.all_words, words)
        seen = np.concatenate((_find(m.words, m.counts, m.all_words, np.array([END])), count[:-1]))
        row = np.repeat(part.column("row").to_numpy(), np.diff(bounds))
        return row, words, _before(words), seen, count

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(batches):
            found = []
            for part in group:
                ids = part.column("doc_id")
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                yield _sums(part.column("row").to_numpy(), [], bits, (ids.fill_null(0).to_numpy(), named))
                row, words, before, seen, count = known_words(part)
                here = (seen >= 0) & (count >= 0)
                found.append([c[here] for c in (row, _pairs(before, words, width), seen, count)])
            joined = [np.concatenate(c) for c in zip(*found)]
            del found
            yield from ask(*joined)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", limit=_PORTION_BYTES):
                row, words, before, seen, count = known_words(part)
                there = (seen < 0) | (count < 0)
                row, words, before, seen, count = (c[there] for c in (row, words, before, seen, count))
                wanted = np.where(seen < 0, before, words)
                columns = [pa.array(c) for c in (row, _pairs(before, words, width).view(np.int64), seen, count, wanted.view(np.int64))]
                columns.append(pa.array(words.view(np.int64), mask=(seen >= 0) | (count >= 0)))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "pair", "seen", "count", "wanted", "next"])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            row, pair, seen, count = (batch.column(c).to_numpy() for c in ("row", "pair", "seen", "count"))
            group.append((row, pair.view(np.uint64), seen, count))
            size += batch.num_rows
            if size >= _TOGETHER:
                yield from ask(*(np.concatenate(c) for c in zip(*group)))
                group, size = [], 0
        if size:
            yield from ask(*(np.concatenate(c) for c in zip(*group)))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part's pairs come before the questions to it."""
        at, table, counts, done, size = None, None, None, [], 0
        sums = np.empty(0, np.int64), np.empty(0)

        def added() -> tuple[np.ndarray, np.ndarray]:
            rows, value = end(*(np.concatenate(c) for c in zip(*done)))
            rows, of = np.unique(np.concatenate((sums[0], rows)), return_inverse=True)
            return rows, np.bincount(of, weights=np.concatenate((sums[1], value)), minlength=len(rows))

        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            results = batch.filter(pa.array(kinds == _RESULT))
            if results.num_rows:
                yield results.select(names)
            for i in np.flatnonzero(kinds != _RESULT):
                part, keys, rows, factors = (batch.column(c)[i].as_py() for c in ("part", "keys", "rows", "factors"))
                keys = _unpacked_keys(keys)
                if kinds[i] == _TABLE:
                    at, table, counts = part, keys, _unpacked(rows, np.int64)
                    continue
                n = _find(table, counts, True, keys) if part == at else np.zeros(len(keys), np.int64)
                done.append((_unpacked_rows(rows, len(keys)), _unpacked_factors(factors) * n))
                size += len(keys)
                if size >= _TOGETHER:
                    sums, done, size = added(), [], 0
                    if len(sums[0]) >= _SUMS_TOGETHER:
                        yield _sums(sums[0], [sums[1]], bits).select(names)
                        sums = np.empty(0, np.int64), np.empty(0)
        if size:
            sums = added()
        if len(sums[0]):
            yield _sums(sums[0], [sums[1]], bits).select(names)

    names = [c.split()[0] for c in _SUMS.split(", ")]
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    messages = docs.mapInArrow(frequent, _MESSAGE)
    if not m.all_words:
        # One look-up finishes nearly every token. Only where both words are rare, the second one is looked up next.
        open_tokens = docs.mapInArrow(rare, "row long, pair long, seen long, count long, wanted long, next long")
        counts = m.rare_words.select(F.col("word").alias("entry"), "n")
        n, seen, count = F.coalesce("n", F.lit(0)), F.col("seen"), F.col("count")
        found = open_tokens.join(counts, F.col("wanted") == F.col("entry"), "left").select(
            "row", "pair", F.when(seen < 0, n).otherwise(seen).alias("seen"), F.when(seen < 0, count).otherwise(n).alias("count"), "next"
        )
        both_rare = found.where(count < 0).join(counts, F.col("next") == F.col("entry"), "left")
        found = found.where(count >= 0).unionByName(both_rare.select("row", "pair", "seen", n.alias("count"), "next"))
        messages = messages.unionByName(found.mapInArrow(looked_up, _MESSAGE))
    if m.all_words and m.all_pairs:
        return _totals(messages.select(*names))
    table = m.pairs.select("part", F.lit(_TABLE).alias("kind"), "keys", F.col("counts").alias("rows"))
    messages = messages.unionByName(table, allowMissingColumns=True)
    return _totals(messages.repartition("part").sortWithinPartitions("part", "kind").mapInArrow(answer, _SUMS))


def _mixture(held: DataFrame, m: NgramModel) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation over the deleted text.

    All its tokens count. They are gathered by bucket and by both estimates in steps of a twelfth part, so
    what reaches the driver is bounded by the number of such steps.
    """
    total = max(m.total, 1)

    def begin(row: np.ndarray, seen: np.ndarray, count: np.ndarray) -> tuple:
        level = np.where(count > 0, np.round(_BINS * np.log2(np.maximum(count, 1))), -1).astype(np.int64)
        return None, _bucket(seen) * 1024 + level + 1, 1 / np.maximum(seen, 1)

    def end(cell: np.ndarray, share: np.ndarray) -> tuple:
        step = np.where(share > 0, np.round(_BINS * np.log2(np.maximum(share, 1e-18))), -1000).astype(np.int64)
        return cell * 4096 + step + 2048, np.ones(len(cell))

    sent = held.sparkSession.sparkContext.broadcast(m)
    cells = _sums_over_tokens(held, m, sent, begin, end).where("score > 0").toArrow()
    sent.destroy()
    code, n = cells["row"].to_numpy(), cells["score"].to_numpy()
    bucket, level, step = code // 4096 // 1024, code // 4096 % 1024 - 1, code % 4096 - 2048
    parts = np.stack(
        [
            np.where(step > -1000, 2.0 ** (step / _BINS), 0.0),
            np.where(level >= 0, 2.0 ** (level / _BINS), 0.0) / total,
            np.full(len(n), 1 / (m.distinct + 1)),
        ],
        axis=1,
    )
    weights = m.weights.copy()
    weights[0] = [0.0, 0.9, 0.1]
    for b in range(BUCKETS):
        own, size = parts[bucket == b], n[bucket == b]
        for _ in range(100 if len(own) else 0):
            joint = own * weights[b]
            weights[b] = ((joint / joint.sum(axis=1, keepdims=True)) * size[:, None]).sum(axis=0) + [0 if b == 0 else 1e-3, 1e-3, 1e-3]
            weights[b] /= weights[b].sum()
    return weights


def score_texts(docs: DataFrame, m: NgramModel) -> DataFrame:
    """Log10 probability of every whole text of `docs` (`doc_id`, `text`).

    Returns one row per input row: `doc_id`, `n_tokens` (words and one end), `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (each token's share of all, with 0.1 added to every count)
    and `score` (the model's). A null or empty text is one end token. Rows are known by their place, so `docs`
    must have the same rows in the same order each time it is read, as a stored table has.
    """
    total, distinct = max(m.total, 1), m.distinct
    room = total + 0.1 * (distinct + 1) if m.total else 0.1 * (distinct + 1)
    weights = m.weights

    def begin(row: np.ndarray, seen: np.ndarray, count: np.ndarray) -> tuple:
        w = weights[_bucket(seen)]
        chance = w[:, 1] * count / total + w[:, 2] / (distinct + 1)
        base = np.log10((count + 0.1) / room)
        return [np.ones(len(row)), count > 0, base, np.log10(chance)], row, w[:, 0] / np.maximum(seen, 1) / chance

    def end(row: np.ndarray, gain: np.ndarray) -> tuple:
        return row[gain > 0], np.log1p(gain[gain > 0]) / np.log(10)

    sent = docs.sparkSession.sparkContext.broadcast(m)
    sums = _sums_over_tokens(docs, m, sent, begin, end)
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(m.total).cast("long").alias("train_tokens"), "base_score", "score")
