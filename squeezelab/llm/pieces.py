"""Sampled SentencePiece segmentations and their lossless decoding.

All ways to cut a text into pieces of a vocabulary form a lattice. Forward filtering sums the
probability of the paths into each of its nodes, and backward sampling walks from the end to the
beginning, choosing each piece with the probability of the paths through it. The random numbers depend
on the row's key and the position alone, so a row gets the same segmentation in every run, batch and
partition.

No piece reaches over the beginning of a run of spaces or over a line break, so the lattice falls into
short parts there. Each distinct part of a few megabytes of text is filtered once, and all its
occurrences are sampled together with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from squeezelab.llm.textarrays import byte_range_hashes, mix, portions, range_positions, text_bytes

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Log-probability of a byte piece, for characters that the vocabulary lacks.
BYTE_WEIGHT = -30.0
#: Text that a task samples at a time; its lattice takes some hundred times as much memory.
LATTICE_BYTES = 1 << 18
#: Piece ids that a task decodes at a time.
_DECODED = 1 << 18
#: Bytes of a character by its first one; 0 for those that follow.
_SIZE = np.repeat(np.array([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])


@dataclass
class Pieces:
    """A vocabulary: each id's bytes (a space for the library's space mark), and a trie of the ordinary pieces.

    The children of a trie node lie at `base[node] + byte` in `owner` and `child`, where `owner` names the node. `ends` is the id of
    the piece that ends at a node, or -1.
    `weights` are log-probabilities. A BPE vocabulary ranks its pieces by merge order and has no
    probabilities; Zipf's law over the ranks supplies them.
    """

    data: np.ndarray
    bounds: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    child: np.ndarray
    ends: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray


def load_pieces(path: str, flatness: float = 1.0) -> Pieces:
    """Read a SentencePiece model file with byte fallback.

    `flatness` is the exponent on the piece probabilities: near 0 all segmentations are equally
    likely, large values favour the most probable one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled, ordinary, byte_ids = [], [], np.zeros(256, np.int64)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            spelled.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace("▁", " ").encode())
            ordinary.append(i)
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in spelled])))
    data = np.frombuffer(b"".join(spelled), np.uint8)
    weights = np.full(len(spelled), flatness * BYTE_WEIGHT)
    weights[ordinary] = -flatness * np.log(np.arange(len(ordinary)) + 2.7)
    return Pieces(data, bounds, *_trie({spelled[i]: i for i in ordinary}), weights, byte_ids)


def _trie(ids: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """`base`, `owner`, `child` and `ends` of `Pieces`. Each node has room from its least to its greatest next byte."""
    nodes = {b"": 0}
    for piece in ids:
        for n in range(1, len(piece) + 1):
            nodes.setdefault(piece[:n], len(nodes))
    own = np.arange(1, len(nodes))
    parent = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
    byte = np.array([prefix[-1] for prefix in nodes if prefix], np.int64)
    least, most = np.full(len(nodes), 256), np.full(len(nodes), 255)
    np.minimum.at(least, parent, byte)
    most[parent] = 0
    np.maximum.at(most, parent, byte)
    room = most - least + 1
    base = np.cumsum(room) - room - least + 256
    owner, child = np.full(int(room.sum()) + 512, -1, np.int32), np.zeros(int(room.sum()) + 512, np.int32)
    owner[base[parent] + byte], child[base[parent] + byte] = parent, own
    return base, owner, child, np.array([ids.get(prefix, -1) for prefix in nodes])


def _edges(parts: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece that fits into the parts: first byte, length and id."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(parts))
    size = _SIZE[parts]
    spelled = np.zeros(len(parts), dtype=bool)
    found = []
    at = np.flatnonzero(size > 0)
    node, n = np.zeros(len(at), np.int64), 0
    while len(at):
        slot = pieces.base[node] + parts[at + n]
        fits = pieces.owner[slot] == node
        at, node = at[fits], pieces.child[slot[fits]]
        n += 1
        piece = pieces.ends[node]
        hit = piece >= 0
        start = at[hit]
        spelled[start[size[start] == n]] = True
        found.append((start, np.full(len(start), n), piece[hit]))
        more = left[at] > n
        at, node = at[more], node[more]
    lead = np.flatnonzero((size > 0) & ~spelled)
    single = range_positions(lead, np.minimum(size[lead], left[lead]))
    found.append((single, np.ones(len(single), np.int64), pieces.byte_ids[parts[single]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of numbers from 0, by 16 bits at a time, for which numpy has a radix sort."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 16):
        order = order[np.argsort((keys[order] >> shift).astype(np.uint16), kind="stable")]
    return order


def _filtered(parts: np.ndarray, bounds: np.ndarray, pieces: Pieces):
    """Forward filtering: for each lattice node the pieces that end there and their running share.

    Node i + k stands before byte i of part k. Returns the first edge of each node, and for each edge
    the node it comes from, its piece and the running sum of the probabilities of the node's edges.
    """
    start, length, piece = _edges(parts, bounds, pieces)
    part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[start]
    depth = start + length - bounds[part]
    to = start + length + part
    order = _order(depth * np.int64(len(parts) + len(bounds)) + to)
    depth, to, piece = depth[order], to[order], piece[order]
    source = to - length[order]
    total = np.zeros(len(parts) + len(bounds) - 1)
    share = np.empty(len(to))
    first = np.zeros(len(total), np.int64)
    levels = np.flatnonzero(np.concatenate(([True], depth[1:] != depth[:-1], [True]))) if len(depth) else np.zeros(1, int)
    for a, b in zip(levels[:-1].tolist(), levels[1:].tolist()):
        node = to[a:b]
        heads = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
        sizes = np.diff(np.append(heads, b - a))
        value = total[source[a:b]] + pieces.weights[piece[a:b]]
        most = np.maximum.reduceat(value, heads)
        value = np.exp(value - np.repeat(most, sizes))
        running = value
        for k in range(1, int(sizes.max())):  # within each node alone: the same sums whatever else is in the batch
            at = heads[sizes > k] + k
            running[at] += running[at - 1]
        sums = running[heads + sizes - 1]
        total[node[heads]] = most + np.log(sums)
        running /= np.repeat(sums, sizes)
        running[heads + sizes - 1] = 2.0
        share[a:b] = running
        first[node[heads]] = heads + a
    return first, source, piece, share


def sample_segmentations(data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, pieces: Pieces):
    """Piece ids of all rows one after another, and each row's bounds in them.

    As in the library, a text that is not empty is read with one space before it.
    """
    filled = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][filled], 32)
    bounds = bounds + np.concatenate(([0], np.cumsum(filled)))
    if not len(data):
        return np.empty(0, np.int32), bounds
    cut = (data == 32) | (data == 10)
    cut[1:] &= ~((data[1:] == 32) & (data[:-1] == 32))
    cut[1:] |= data[:-1] == 10
    cut[bounds[:-1][filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    hashes = byte_range_hashes(data, starts, ends)
    order = np.argsort(hashes)
    fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    kind = np.empty(len(starts), np.int64)
    kind[order] = np.cumsum(fresh) - 1
    model = order[fresh]
    lengths = ends[model] - starts[model]
    parts = data[range_positions(starts[model], lengths)]
    part_bounds = np.concatenate(([0], np.cumsum(lengths)))
    first, source, piece, share = _filtered(parts, part_bounds, pieces)

    row = np.searchsorted(bounds, starts, side="right") - 1
    before = np.searchsorted(starts, bounds)
    key = mix(seeds[row] + (np.arange(len(starts)) - before[row]).astype(np.uint64) * _STEP)
    node = part_bounds[kind + 1] + kind
    home = part_bounds[kind] + kind
    active = np.arange(len(starts))
    steps, count = [], np.zeros(len(starts), np.int64)
    while len(active):
        key[active] += _STEP
        draw = (mix(key[active]) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        edge = first[node[active]]
        over = np.flatnonzero(draw >= share[edge])
        while len(over):
            edge[over] += 1
            over = over[draw[over] >= share[edge[over]]]
        steps.append((active, piece[edge].astype(np.int32)))
        count[active] += 1
        node[active] = source[edge]
        active = active[node[active] != home[active]]
    last = np.cumsum(count)
    ids = np.empty(int(last[-1]), np.int32)
    for k, (of, chosen) in enumerate(steps):
        ids[last[of] - 1 - k] = chosen
    return ids, np.concatenate(([0], last))[before]


def encode_pieces(docs: DataFrame, pieces: Pieces, seed: int = 0) -> DataFrame:
    """`docs` (`doc_id`, `text` and any others) with `piece_ids`, one sampled segmentation of each whole text.

    The sample depends on `doc_id`, `seed` and the text. A null or empty text has no pieces; a null
    `doc_id` is a key of its own. An input column `piece_ids` is replaced.
    """
    own = [c for c in docs.columns if c != "piece_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", limit=LATTICE_BYTES):
                keys = part.column("doc_id").fill_null(-(1 << 62)).to_numpy(zero_copy_only=False).astype(np.int64)
                seeds = mix(mix(keys.view(np.uint64)) + np.uint64(seed))
                ids, bounds = sample_segmentations(*text_bytes(part.column("text")), seeds, pieces)
                column = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), column], names=[*own, "piece_ids"])

    docs = docs.select(*own)
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """`encoded` with `decoded`, the text that its `piece_ids` spell; null ids give an empty text."""
    own = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("piece_ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            row = np.concatenate(([0], np.cumsum(counts)))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(row, row[i] + _DECODED, side="right")) - 1)
                part, own_ids = batch.slice(i, j - i), ids[row[i] : row[j]]
                lengths = np.diff(pieces.bounds)[own_ids]
                data = pieces.data[range_positions(pieces.bounds[own_ids], lengths)]
                ends = np.concatenate(([0], np.cumsum(lengths)))[row[i : j + 1] - row[i]]
                filled = np.diff(ends) > 0
                data = np.delete(data, ends[:-1][filled])
                ends = ends - np.concatenate(([0], np.cumsum(filled)))
                text = pa.Array.from_buffers(
                    pa.large_string(), j - i, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
                ).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), text], names=[*own, "decoded"])
                i = j

    encoded = encoded.select(*own)
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
