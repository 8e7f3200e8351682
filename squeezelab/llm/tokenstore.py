"""Token ids of documents as fixed-width packed bits, written and read through Spark.

The file format is a Parquet table of blocks, so it lives in any store that Spark can reach. A block
holds whole documents: their ids (`doc_ids`), where each ends (`doc_ends`, in tokens from the block's
start) and the `payload`, all token ids in the fewest `bits` that the vocabulary needs. Eight tokens
fill exactly `bits` bytes, so token i of a block lies in the group of bytes at (i // 8) * bits: a reader
unpacks any range without what comes before it. Blocks are numbered in document order: `shard`, then
`block`.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squeezelab.llm.textarrays import byte_range_hashes, portions, range_positions, text_bytes

BLOCKS = "shard int, block int, bits int, doc_ids array<long>, doc_ends array<long>, payload binary"
#: Distinct words whose ids a Python worker remembers, about 40 bytes each.
REMEMBERED = 1_500_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Little-endian packing of each id into `bits` bits; the last group of eight is filled with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range(-(-(bits + shift) // 8)):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids `start` to `stop` of a packed block, reading only the groups of eight that hold them."""
    lo, hi = start // 8, -(-stop // 8)
    packed = np.frombuffer(payload, np.uint8, (hi - lo) * bits, lo * bits).reshape(-1, bits)
    out = np.zeros((hi - lo, 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(hi - lo, np.uint64)
        for j in range(-(-(bits + shift) // 8)):
            value |= packed[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * lo : stop - 8 * lo]


class WordEncoder:
    """Byte-level BPE through the tokenizers library, each distinct word once.

    The library's split pattern never joins text across a space that precedes a visible character, so
    texts are cut there and the parts' ids are put together again. `definition` is the tokenizer's JSON.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        """Begin anew: `known` has the sorted hashes of words, `place` where `bounds` has the range of each one's `ids`."""
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words that are not known yet, in ascending order of their hashes."""
        spaced = (data[starts] == 32) & (ends - starts > 1) & (data[np.minimum(starts + 1, len(data) - 1)] != 32)
        order = np.concatenate((np.flatnonzero(spaced), np.flatnonzero(~spaced)))
        n = int(spaced.sum())
        lengths = (ends - starts)[order]
        joined = data[range_positions(starts[order[:n]], lengths[:n])].tobytes().decode()
        together = np.array(self._ids([joined])[0] if n else [], np.uint32)
        cuts = np.searchsorted(np.cumsum(self.lengths[together]), np.cumsum(lengths[:n])) + 1
        rest = self._ids([data[a:b].tobytes().decode() for a, b in zip(starts[order[n:]], ends[order[n:]])])
        sizes = np.concatenate((np.diff(cuts, prepend=0), [len(x) for x in rest])).astype(np.int64)
        base = len(self.bounds) - 1
        self.ids = np.concatenate((self.ids, together, *(np.array(x, np.uint32) for x in rest)))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes)))
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(base, base + len(order))
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place)

    def _unknown(self, names: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.ones(len(names), dtype=bool)
        return self.known[np.minimum(np.searchsorted(self.known, names), len(self.known) - 1)] != names

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and each row's bounds in them."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = np.zeros(len(data), dtype=bool)
        after = data[1:]
        # Lead bytes C2 and E1 to E3 may begin a space outside of ASCII; not to cut there is always right.
        visible = (after > 32) & (after != 0xC2) & ((after < 0xE1) | (after > 0xE3))
        cut[:-1] = (data[:-1] == 32) & visible
        cut[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = byte_range_hashes(data, starts, ends)
        order = np.argsort(hashes)
        fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
        kind = np.empty(len(starts), np.int64)
        kind[order] = np.cumsum(fresh) - 1
        model = order[fresh]
        names = hashes[model]
        new = self._unknown(names)
        if len(self.known) + new.sum() > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            m = model[new]
            self._learn(data, hashes[m], starts[m], ends[m])
        place = self.place[np.searchsorted(self.known, names)][kind]
        counts = self.bounds[place + 1] - self.bounds[place]
        ids = self.ids[range_positions(self.bounds[place], counts)]
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process: the tasks it runs one after another share the words they have met."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every whole text and write the token ids to `path` in ascending `doc_id` order.

    `docs` has `doc_id` and `text`. Each document ends with `end_id`; a null or empty text is that id
    alone. Rows that repeat a `doc_id` follow each other in the order of their texts; rows without one
    come first. The tokenizer's definition travels with the job, so only the driver reads the file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    bits = max(1, int(max(max(json.loads(definition)["model"]["vocab"].values()), _largest_added(definition), end_id)).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = word_encoder(definition), 0
        for batch in batches:
            for part in portions(batch, "text"):
                ids, bounds = encoder.encode(*text_bytes(part.column("text")))
                ids = np.insert(ids, bounds[1:], end_id)
                ends = bounds[1:] + np.arange(1, part.num_rows + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([TaskContext.get().partitionId()], pa.int32()),
                        pa.array([block], pa.int32()),
                        pa.array([bits], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id")),
                        pa.array([ends], pa.list_(pa.int64())),
                        pa.array([pack(ids, bits)], pa.binary()),
                    ],
                    names=["shard", "block", "bits", "doc_ids", "doc_ends", "payload"],
                )
                block += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path)


def _largest_added(definition: str) -> int:
    return max((t["id"] for t in json.loads(definition).get("added_tokens") or []), default=0)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks written to `path`, with `first_token`: the number of tokens in all blocks before."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("shard", "block", F.element_at("doc_ends", -1).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    inside = F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.withColumn("inside", F.coalesce(inside, F.lit(0))).join(shards, "shard")
    return blocks.join(firsts.select("shard", "block", (F.col("shard_start") + F.col("inside")).alias("first_token")), ["shard", "block"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold for each document: `doc_id`, `start` (tokens of all documents before it),
    `n_tokens` and `ids_crc32` (of the ids as little-endian 32-bit numbers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ends = np.asarray(batch.column("doc_ends")[r].values)
                starts = np.concatenate(([0], ends[:-1]))
                ids = unpack(batch.column("payload")[r].as_buffer(), batch.column("bits")[r].as_py(), 0, int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                first = batch.column("first_token")[r].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[r].values, pa.array(starts + first), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = ["bits", "doc_ids", "doc_ends", "payload", "first_token"]
    return read_blocks(spark, path).select(*columns).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
