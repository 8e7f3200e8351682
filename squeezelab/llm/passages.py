"""Word passages that stand in more than one place, found by recompression.

Recompression rewrites a word sequence in rounds: runs of one symbol and then pairs of neighbours get new
symbols. A symbol's name is a hash of what it stands for, so every task names the same run or pair alike
and equal passages get the same symbols inside, whatever surrounds them. For each symbol the rounds
also track the words that decided it. A window that holds all of those contains the symbol wherever
else the window stands.

Each window of the wanted length is therefore represented by a phrase of such symbols: one symbol and those
of its round that follow it, as far as a given number of words decides them. Of the phrases in a
window it is one of the highest round, and among those the one with the smallest name. Neighbouring
windows mostly share theirs: about one row for nine words leaves a task. Texts meet on the names of
phrases. Phrases found once end the matter for their windows. Where the words around all copies of a
phrase are equal too, all its windows repeat. Only the windows of the remaining phrases, where copies
begin, end or differ, are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.llm.textarrays import byte_range_hashes, mix, portions, range_hashes, range_positions, text_bytes, word_spans
from squeezelab.sources.sinks import stage

ROUNDS = 3
_RUN, _PAIR, _WALL = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25), np.uint64(0xD1B54A32D192ED03)


def _phrases(words: np.ndarray, reach: int) -> np.ndarray:
    """For each position the name of the best phrase of symbols decided by words from there on, at most `reach` of them.

    Smaller is better: names start with the round, later ones first, and go on with a hash of the phrase's
    symbols. Every position has at least its own word, which only stands for long repetitions of one symbol.
    """
    best = np.full(len(words), ROUNDS << 58, np.uint64) | (mix(words) >> np.uint64(6))
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for level in range(1, ROUNDS + 1):
        head = np.flatnonzero(np.concatenate(([True], name[1:] != name[:-1])))
        size = np.diff(np.append(head, len(name))).astype(np.uint64)
        last = np.append(head[1:], len(name)) - 1
        # A run is whole only because the symbols beside it differ, so they have a say as well.
        low, high = low[np.maximum(head - 1, 0)], high[np.minimum(last + 1, len(name) - 1)]
        name = np.where(size > 1, mix(name[head] + size * _RUN), name[head])
        left = (mix(name ^ np.uint64(level)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(name), dtype=bool)
        joins[:-1] = left[:-1] & ~left[1:]
        joined = np.concatenate(([False], joins[:-1]))
        # A symbol that stays alone does so because of the neighbour it might have joined.
        after, before = np.append(high[1:], high[-1:]), np.concatenate((low[:1], low[:-1]))
        follower = np.append(name[1:], name[-1:])
        high = np.where(left, after, high)
        low = np.where(~left, before, low)
        name = np.where(joins, mix(name * _PAIR + follower), name)
        name, low, high = name[~joined], low[~joined], high[~joined]
        near = np.flatnonzero(high - low <= reach)
        if not len(near):
            break
        at = low[near]
        phrase = range_hashes(name, near, np.searchsorted(high, at + reach, side="right"))
        rank = np.uint64((ROUNDS - level) << 58) | (phrase >> np.uint64(6))
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        best[at[first]] = np.minimum(best[at[first]], np.minimum.reduceat(rank, first))
    return best


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each window of `width`."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = at[: len(at) - step], at[step:]
        at = np.where(values[b] < values[a], b, a)
        size += step
    return at


def _anchors(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their phrase: row, first window, number of windows, phrase, hash of their text."""
    rows = len(first) - 1
    walls = np.arange(rows + 1) + first
    fenced = np.insert(words, first, mix(np.arange(rows + 1, dtype=np.uint64) + _WALL))
    reach = length * 4 // 7
    if len(fenced) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    phrases = _phrases(fenced, reach)
    at = _leftmost_least(phrases, length - reach + 1)[: len(fenced) - length + 1]
    row = np.searchsorted(walls, np.arange(len(at)), side="right") - 1
    inside = np.ones(len(at), dtype=bool)
    inside[walls[walls < len(at)]] = False
    inside &= np.arange(len(at)) + length <= np.append(walls, len(fenced))[row + 1]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | ~inside[:-1])) & inside
    begin = np.flatnonzero(new)
    count = np.add.reduceat(inside, begin) if len(begin) else np.empty(0, np.int64)
    phrase = at[begin]
    text = mix(range_hashes(fenced, begin, begin + count + length - 1) + (phrase - begin).astype(np.uint64))
    return row[begin], begin - walls[row[begin]] - 1, count, phrases[phrase].view(np.int64), text.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def _grouped(ranges: DataFrame) -> DataFrame:
    """Per row of text its ranges of windows, as two lists."""
    both = F.collect_set(F.struct("begin", "count"))
    return ranges.groupBy("row").agg(both.alias("r")).select("row", F.col("r.begin").alias("begins"), F.col("r.count").alias("counts"))


def _hashed_words(part: pa.RecordBatch):
    data, bounds = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, bounds)
    return data, starts, ends, first, byte_range_hashes(data, starts, ends)


def _windows(part: pa.RecordBatch, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, among all words of the slice, of the windows in the rows' ranges; and the row of each."""
    begins, counts = part.column("begins"), part.column("counts")
    sizes = begins.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(part.num_rows), sizes)
    counts = counts.flatten().to_numpy()
    return range_positions(begins.flatten().to_numpy() + first[row], counts), np.repeat(row, counts)


def drop_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a passage of `length` words which stands anywhere else as well.

    `docs` has `doc_id` and `text`; other columns are ignored. Words are runs of characters other than ASCII
    white space, compared as they are. A passage lies within one text; its other place may be in the
    same text, and overlap it. All passages are judged on the input, so no copy of one is left.

    Returns one row per input row: `doc_id`, `text` (the remaining words, one space between them),
    `n_words` and `n_removed`. Null and empty texts have no words. Repeated rows repeat each other's passages.
    """

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                _, _, _, first, words = _hashed_words(part)
                row, begin, count, key, text = _anchors(words, first, length)
                columns = [part.column("row").take(pa.array(row)), *map(pa.array, (begin.astype(np.int32), count.astype(np.int32), key, text))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "begin", "count", "key", "context"])

    texts = _keyed(docs)
    anchors = stage(
        texts.select("row", "text").mapInArrow(represent, "row long, begin int, count int, key long, context long")
    )
    shared = stage(
        anchors.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1")
        .select("key", (F.col("low") == F.col("high")).alias("alike"))
    )
    found = stage(anchors.select("row", "begin", "count", "key").join(shared, "key").select("row", "begin", "count", "alike"))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                _, _, _, first, words = _hashed_words(part)
                at, row = _windows(part, first)
                order = np.argsort(at, kind="stable")
                at, row = at[order], row[order]
                columns = [part.column("row").take(pa.array(row)), pa.array((at - first[row]).astype(np.int32))]
                hashes = range_hashes(words, at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes)], names=["row", "begin", "window"])

    unsure = texts.select("row", "text").join(_grouped(found.where("NOT alike")), "row")
    windows = stage(unsure.select("row", "text", "begins", "counts").mapInArrow(spell_out, "row long, begin int, window long"))
    again = stage(windows.groupBy("window").count().where("count > 1").select("window"))
    repeated = found.where("alike").select("row", "begin", "count").unionByName(
        windows.join(again, "window").select("row", "begin", F.lit(1).alias("count"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                starts, ends, first = word_spans(data, bounds)
                at, _ = _windows(part, first)
                change = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + length, minlength=len(starts) + 1)
                kept = np.flatnonzero(np.cumsum(change)[: len(starts)] == 0)
                sizes = ends[kept] - starts[kept]
                of = np.searchsorted(kept, first)
                after = np.concatenate(([0], np.cumsum(sizes + 1)))
                out = np.full(after[-1], 32, np.uint8)
                out[range_positions(after[:-1], sizes)] = data[range_positions(starts[kept], sizes)]
                # Each word has a space after it; the last one of every row goes.
                filled = np.diff(of) > 0
                out = np.delete(out, after[of[1:][filled]] - 1)
                cuts = (after[of] - np.concatenate(([0], np.cumsum(filled)))).astype(np.int64)
                text = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(out)])
                n_words = np.diff(first)
                columns = [part.column("doc_id"), text.cast(pa.string()), pa.array(n_words), pa.array(n_words - np.diff(of))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])

    marked = texts.join(_grouped(repeated), "row", "left")
    return marked.select("doc_id", "text", "begins", "counts").mapInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long"
    )
