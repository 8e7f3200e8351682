"""Periodic runs of words: stretches of a text in which the same few words come again and again.

Loops of a generator, repeated table rows and stuck scrapers leave such stretches. A run is a stretch with a
smallest period of q words that holds at least three periods and 24 words and that no neighbouring word extends.

Runs are found with a suffix automaton whose suffix links are kept as a link-cut tree. Every node belongs to a
path segment coloured by the last place where its words ended. Appending a word recolours the path from
the new state to the root. Each old segment on it gives the longest stretch of words that ended at the old
place and ends here again. If the distance between both places is at most half that length, the stretch
is periodic, and comparing the words after it gives the whole run.

A run of 24 words holds 16 words in a row that occur again inside it. So only stretches covered by such
repeats go through the automaton; a text without any costs a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from squeezelab.llm.textarrays import byte_range_hashes, mix, portions, range_hashes, range_positions, text_bytes, word_spans

SHORTEST = 24
PERIODS = 3
_REPEATED = SHORTEST - SHORTEST // PERIODS  # words in a row that every run holds twice

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start: bigint, length: bigint, period: bigint>"


def repeated_stretches(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold runs; row i owns the words first[i] to first[i+1].

    A stretch is covered by windows of `_REPEATED` words that occur at least twice in it. Cutting out
    the rest can leave windows whose other occurrence is in another stretch, so this goes on until nothing changes.
    """
    at = np.arange(max(len(words) - _REPEATED + 1, 0))
    windows = range_hashes(words, at, at + _REPEATED)
    starts, ends = first[:-1], first[1:]
    while True:
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        size = ends - starts - _REPEATED + 1
        at, of = range_positions(starts, size), np.repeat(np.arange(len(starts)), size)
        keys = windows[at] ^ mix(of.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        equal = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        at, of = at[twice], of[twice]
        if not len(at):
            return at, at
        cut = np.flatnonzero((of[1:] != of[:-1]) | (at[1:] - at[:-1] > _REPEATED)) + 1
        before = (ends - starts).sum()
        starts, ends = at[np.concatenate(([0], cut))], at[np.concatenate((cut - 1, [len(at) - 1]))] + _REPEATED
        if (ends - starts).sum() == before:
            return starts, ends


def runs_in(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs of one stretch as (start, length, smallest period), in order of discovery.

    State 0 stands for "none" and state 1 for the empty suffix. `up`, `left` and `right` hold the splay trees of the
    path segments, ordered by depth; the root of each tree knows the segment's colour.
    """
    length, link, edges = [0, 0], [0, 0], [{}, {}]
    up, left, right, colour = [0, 0], [0, 0], [0, 0], [-1, -1]
    runs: list[tuple[int, int, int]] = []
    known: dict[int, int] = {}
    n = len(words)

    def splay(x: int) -> None:
        while True:
            p = up[x]
            if left[p] == x:
                on_left = True
            elif right[p] == x:
                on_left = False
            else:
                return
            g = up[p]
            if g and left[g] == p:
                # With x and p on the same side, p turns first.
                if on_left:
                    b = right[p]
                    left[g] = b
                    if b:
                        up[b] = g
                    right[p] = g
                    b = right[x]
                    left[p] = b
                    if b:
                        up[b] = p
                    right[x] = p
                    top = up[g]
                    up[g] = p
                    up[p] = x
                else:
                    b = left[x]
                    right[p] = b
                    if b:
                        up[b] = p
                    left[x] = p
                    b = right[x]
                    left[g] = b
                    if b:
                        up[b] = g
                    right[x] = g
                    top = up[g]
                    up[g] = up[p] = x
                old = g
            elif g and right[g] == p:
                if on_left:
                    b = right[x]
                    left[p] = b
                    if b:
                        up[b] = p
                    right[x] = p
                    b = left[x]
                    right[g] = b
                    if b:
                        up[b] = g
                    left[x] = g
                    top = up[g]
                    up[g] = up[p] = x
                else:
                    b = left[p]
                    right[g] = b
                    if b:
                        up[b] = g
                    left[p] = g
                    b = left[x]
                    right[p] = b
                    if b:
                        up[b] = p
                    left[x] = p
                    top = up[g]
                    up[g] = p
                    up[p] = x
                old = g
            else:
                if on_left:
                    b = right[x]
                    left[p] = b
                    if b:
                        up[b] = p
                    right[x] = p
                else:
                    b = left[x]
                    right[p] = b
                    if b:
                        up[b] = p
                    left[x] = p
                top = g
                up[p] = x
                old = p
            up[x] = top
            if top and left[top] == old:
                left[top] = x
            elif top and right[top] == old:
                right[top] = x
            else:
                colour[x] = colour[old]
                return

    last = 1
    for i, word in enumerate(words):
        state = len(length)
        length.append(length[last] + 1)
        edges.append({})
        link.append(0)
        up.append(0)
        left.append(0)
        right.append(0)
        colour.append(i)
        p = last
        while p and word not in edges[p]:
            edges[p][word] = state
            p = link[p]
        suffix = edges[p][word] if p else 1
        if p and length[suffix] != length[p] + 1:
            # A shorter part of this state now has an end of its own: it becomes the state's new parent.
            whole, suffix = suffix, len(length)
            length.append(length[p] + 1)
            edges.append(edges[whole].copy())
            link.append(link[whole])
            splay(whole)
            above = left[whole]
            up.append(whole)
            left.append(above)
            right.append(0)
            colour.append(-1)
            if above:
                up[above] = suffix
            left[whole] = link[whole] = suffix
            while p and edges[p].get(word) == whole:
                edges[p][word] = suffix
                p = link[p]
        link[state] = suffix
        last = state

        up[state] = suffix
        below, x = state, suffix
        while x:
            splay(x)
            ended = colour[x]
            shared, period = length[x], i - ended
            if shared >= (PERIODS - 1) * period and known.get(period, -1) < i:
                end = i + 1
                while end < n and words[end] == words[end - period]:
                    end += 1
                known[period] = end - 1
                start = ended - shared + 1
                if end - start >= SHORTEST:
                    runs.append((start, end - start, period))
            other = right[x]
            if other:
                colour[other] = ended
            right[x] = below
            below = x
            x = up[x]
        colour[below] = i
    return runs


def word_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text of `docs` (`doc_id`, `text`), and the text with one period of each run.

    Words are what stands between ASCII white space, compared by 64-bit hashes of their bytes. Returns one row per
    input row, repeated and null ids included: `doc_id`, `n_words`, `runs` (array of `start` as a word number from 0,
    `length` and `period`, by start and period), `strongest` (the run with the most periods, then the first, then
    the one with the shortest period; null without runs) and `text` (the words left after every run keeps its first
    period, joined by one space). A null or empty text has no words and an empty result. Other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                yield _runs_of_texts(part)

    schema = f"doc_id long, n_words long, runs array<{_RUN_SQL}>, strongest {_RUN_SQL}, text string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def _runs_of_texts(part: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = text_bytes(part.column("text"))
    starts, ends, first = word_spans(data, bounds)
    words = byte_range_hashes(data, starts, ends)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
    changes = np.zeros(len(words) + 1, np.int64)
    begins, stops = repeated_stretches(words, first)
    for a, b, row in zip(begins.tolist(), stops.tolist(), (np.searchsorted(first, begins, side="right") - 1).tolist()):
        numbers = np.unique(words[a:b], return_inverse=True)[1].tolist()
        for start, length, period in runs_in(numbers):
            found[row].append((a + start - int(first[row]), length, period))
            changes[a + start + period] += 1
            changes[a + start + length] -= 1
    strongest = []
    for runs in found:
        runs.sort(key=lambda r: (r[0], r[2]))
        best = None
        for run in runs:
            if best is None or run[1] * best[2] > best[1] * run[2]:
                best = run
        strongest.append(best)
    kept = np.cumsum(changes[:-1]) == 0
    named = [dict(zip(("start", "length", "period"), r)) if r else None for r in strongest]
    lists = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
    columns = [
        part.column("doc_id").cast(pa.int64()),
        pa.array(np.diff(first)),
        pa.array(lists, pa.list_(_RUN)),
        pa.array(named, _RUN),
        joined_words(data, starts, ends, first, kept),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "strongest", "text"])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words joined by one space."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, size = starts[kept], (ends - starts)[kept]
    follows = np.append(row[1:] == row[:-1], False) if len(row) else np.empty(0, bool)
    size = size + follows
    out = np.append(data, np.uint8(0x20))[range_positions(starts, size)]
    out[np.cumsum(size)[follows] - 1] = 0x20
    bounds = np.concatenate(([0], np.cumsum(np.bincount(row, weights=size, minlength=len(first) - 1)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(bounds.tobytes()), pa.py_buffer(out.tobytes()))
