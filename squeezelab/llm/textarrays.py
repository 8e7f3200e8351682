"""Text columns as byte arrays: word positions, 64-bit word hashes and shingle hashes without Python strings.

Arrow hands a task its text as one UTF-8 buffer with row offsets. Everything here works on that
buffer with numpy, a few megabytes at a time, so that memory follows the largest single text and not
the batch. Hashes depend on the bytes alone: every task on every machine gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PORTION_BYTES = 4 << 20
_SPAN = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values and sums spread over the whole range."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, _SPAN), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range; `values` are 64-bit numbers, ranges are in order of start.

    A polynomial in an odd base modulo 2^64, taken from running sums, so that overlapping ranges
    cost no more than separate ones. Equal content gives equal hashes at any position.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, lo + _SPAN)))
        hi = int(ends[i:j].max())
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[lo:hi] * powers(_BASE, hi - lo), out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * powers(_INVERSE, hi - lo + 1)[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """`range_hashes` over bytes, turning them into numbers a span at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, lo + _SPAN)))
        hi = int(ends[i:j].max())
        out[i:j] = range_hashes(_BYTE[data[lo:hi]], starts[i:j] - lo, ends[i:j] - lo)
        i = j
    return out


def range_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n+1 row bounds in them; null reads as empty."""
    column = column.fill_null("") if column.null_count else column
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return body[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(batch: pa.RecordBatch, *columns: str, limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts in `columns` hold at most `limit` bytes together, or a single row."""
    bounds = sum(text_bytes(batch.column(c))[1] for c in columns)
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes other than ASCII white space) and each row's first word.

    The third array has n+1 entries: row i owns the words first[i] to first[i+1].
    """
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | cut[1:-1]
    last[:-1] &= ~word[1:] | cut[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `width` words inside a row, and each row's first shingle.

    A row with fewer words has its whole sequence as its one shingle; a row without words has none.
    """
    n = np.diff(first)
    at = np.arange(len(words))
    ends = np.minimum(at + width, np.repeat(first[1:], n))
    keep = (ends - at == width) | (at == np.repeat(first[:-1], n))
    bounds = np.concatenate(([0], np.cumsum(np.where(n > 0, np.maximum(n - width + 1, 1), 0))))
    return range_hashes(words, at[keep], ends[keep]), bounds


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(column: pa.Array, width: int, lower: bool = True) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z read as a-z if `lower`."""
    data, bounds = text_bytes(column)
    data = LOWER_ASCII[data] if lower else data
    starts, ends, first = word_spans(data, bounds)
    values, of = shingle_hashes(byte_range_hashes(data, starts, ends), first, width)
    for a, b in zip(of[:-1].tolist(), of[1:].tolist()):
        yield sorted_distinct(values[a:b])
