"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn. The cheapest
edits that make a conversation well-formed are found as Hirschberg's alignment does: a forward vector
holds the least cost of reaching each of the four states (nothing yet, after system, after user, after assistant),
a backward vector the least cost of ending well from it. Where both meet in the middle, the best crossing is
taken and both halves are solved in the same way, so memory grows with the turns and not with turns times states.

Among equally cheap edits, the audit (one letter for each edit) that comes first in ASCII order wins. The forward vector
therefore also ranks its states by their least audit. An inserted turn counts to the half of the turn that
follows it, so no audit is the beginning of another one and the ranks decide.

A long conversation is no task of its own. Turns are sorted over all partitions and packed into fragments of
bounded size. Only conversations in several fragments have a small cost table made of each; their vectors meet at the
fragments' borders, and then every fragment is repaired by itself.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.sources.sinks import stage

FRAGMENT_TURNS = 2000
FRAGMENT_BYTES = 4 << 20

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A turn's code: its role's place in ROLES, plus CUT for a truncated text; or one of the two that must go.
ROLES = "sua?"
CUT, BLANK, DUPLICATE = 4, 8, 9

START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_WANTED = ("user", "user", "assistant", "user")  # the role that an edit gives in each state
# Turns to insert after the last one, by state.
_TAIL = ("", "II", "I", "")


def _moves(code: int) -> list[dict[int, tuple[int, str]]]:
    """By state before a turn: the states after it, each with the cheapest edits that lead there."""
    out = []
    for state in range(4):
        found: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            options = [(state, DELETE, "D")]
            if code < BLANK:
                kept = _NEXT.get((state, ROLES[code % CUT]))
                options += [(kept, 0, "K")] if kept is not None else []
                options += [(_NEXT[state, _WANTED[state][0]], REROLE, "R")]
            for after, own, edit in options:
                total = cost + own + (TRUNCATED if CUT <= code < BLANK and edit != "D" else 0)
                found[after] = min(found.get(after, (total, edits + edit)), (total, edits + edit))
            state = _NEXT[state, _WANTED[state][0]]
        out.append(found)
    return out


MOVES = [_moves(code) for code in range(10)]

# A vector has (cost, rank) or None for each state.
Vector = tuple[tuple[int, int] | None, ...]
_steps: dict[tuple, tuple[int, Vector]] = {}
_costs: dict[tuple, tuple[int, tuple]] = {}


def _only(state: int) -> Vector:
    return tuple((0, 0) if s == state else None for s in range(4))


def _ranked(found: dict[int, tuple]) -> tuple[int, Vector]:
    """States with (cost, order) as a vector whose least cost is 0, and that least cost."""
    base = min(cost for cost, *_ in found.values())
    order = sorted(found, key=lambda s: found[s][1:])
    return base, tuple((found[s][0] - base, order.index(s)) if s in found else None for s in range(4))


def _reached(before: Vector, moves: Sequence[dict[int, tuple]]) -> tuple[int, Vector]:
    found: dict[int, tuple] = {}
    for entry, options in zip(before, moves):
        if entry:
            for after, (cost, order) in options.items():
                candidate = (entry[0] + cost, entry[1], order)
                found[after] = min(found.get(after, candidate), candidate)
    return _ranked(found)


def forward(codes: bytes, vector: Vector) -> tuple[int, Vector]:
    """Least cost of reaching each state after all turns from `vector`, as a common part and a vector."""
    total = 0
    for code in codes:
        key = vector, code
        if key not in _steps:
            _steps[key] = _reached(vector, MOVES[code])
        cost, vector = _steps[key]
        total += cost
    return total, vector


def backward(codes: bytes, ends: tuple) -> tuple:
    """Least cost from each state before all turns to the `ends`, less a common part."""
    for code in reversed(codes):
        key = ends, code
        if key not in _costs:
            least = [min(c + ends[t] for t, (c, _) in options.items()) for options in MOVES[code]]
            _costs[key] = tuple(c - min(least) for c in least)
        ends = _costs[key]
    return ends


def crossing(reached: Vector, ends: tuple) -> int:
    """The state in which the audit-least of the cheapest edits pass from one part to the next."""
    return min((cost + ends[s], rank, s) for s, (cost, rank) in ((s, e) for s, e in enumerate(reached) if e))[2]


def least_audit(codes: bytes, entry: int = START, leave: int | None = None) -> str:
    """The audit-least of the cheapest edits from state `entry` to state `leave`, or to a good end if that is None."""
    tail = ""
    if leave is None:
        leave = crossing(forward(codes, _only(entry))[1], tuple(INSERT * len(t) for t in _TAIL))
        tail = _TAIL[leave]
    done, open_parts = [], [(0, len(codes), entry, leave)] if codes else []
    while open_parts:
        low, high, a, b = open_parts.pop()
        if high - low == 1:
            done.append(MOVES[codes[low]][a][b][1])
            continue
        middle = (low + high) // 2
        ends = backward(codes[middle:high], tuple(0 if s == b else math.inf for s in range(4)))
        c = crossing(forward(codes[low:middle], _only(a))[1], ends)
        open_parts += [(middle, high, c, b), (low, middle, a, c)]
    return "".join(done) + tail


def apply_audit(audit: str, codes: bytes, roles: Sequence[str], texts: Sequence[str], entry: int = START) -> tuple[int, list[dict]]:
    """Cost of the edits and the turns that they leave, each with `role` and `text`."""
    cost, state, at, turns = 0, entry, 0, []
    for edit in audit:
        if edit == "D":
            cost += DELETE
            at += 1
            continue
        role, text = _WANTED[state], ""
        if edit == "I":
            cost += INSERT
        else:
            text = texts[at]
            if edit == "K":
                role = roles[at]
            else:
                cost += REROLE
            cost += TRUNCATED if codes[at] >= CUT else 0
            at += 1
        turns.append({"role": role, "text": text})
        state = _NEXT[state, role[0]]
    return cost, turns


# ------------------------------------------------------------------ over a table of turns


def _coded(turns: DataFrame) -> DataFrame:
    """Turns with their place in the order and their code. Copies in the very same place are left to `_pack`."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("at"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    same = [F.xxhash64("role", "text").alias("k1"), F.xxhash64("text", F.lit(1), "role").alias("k2")]
    keys = ["conv_id", "k1", "k2"]
    repeated = rows.select("conv_id", "at", *same).groupBy(*keys).agg(F.min("at").alias("seen"), F.count(F.lit(1)).alias("n"))
    repeated = stage(repeated.where("n > 1").drop("n"))
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.instr(F.lit(ROLES[:3]), F.left("role", F.lit(1)))
    initial = F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1)
    code = (
        F.when(rest == "", BLANK)
        .when(F.col("at") > F.col("seen"), DUPLICATE)
        .when(F.right(rest, F.lit(1)).isin(".", "!", "?"), initial)
        .otherwise(initial + CUT)
    )
    return rows.select("*", *same).join(repeated, keys, "left").select("conv_id", "at", "role", "text", initial.alias("initial"), code.alias("code"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as fragments: the turns of one conversation that follow each other, up to the fragment's bounds."""
    names = ["conv_id", "place", "initials", "codes", "roles", "texts"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string())]
    ready, current, before, size, done = [], None, None, 0, 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), kinds)], names=names)

    for found in batches:
        for conv, at, role, text, initial, code, place in zip(*(c.to_pylist() for c in found.columns)):
            if current is None or current[0] != conv or len(current[4]) >= FRAGMENT_TURNS or size >= FRAGMENT_BYTES:
                done += size
                if done >= FRAGMENT_BYTES or len(ready) >= FRAGMENT_TURNS:
                    yield batch()
                    ready, done = [], 0
                current, size = (conv, place, bytearray(), bytearray(), [], []), 0
                ready.append(current)
            turn = (conv, at, role, text)
            current[2].append(initial)
            current[3].append(DUPLICATE if turn == before and code != BLANK else code)
            current[4].append(role)
            current[5].append(text)
            size += len(text)
            before = turn
    if ready:
        yield batch()


def _cost_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every fragment: cost and rank of each state after it, by the state before it (-1: not reached)."""
    for batch in batches:
        tables = []
        for codes in batch.column("codes").to_pylist():
            table = []
            for entry in range(4):
                base, vector = forward(codes, _only(entry))
                table += [x for e in vector for x in ((e[0] + base, e[1]) if e else (-1, -1))]
            tables.append(table)
        last = [c[-1] for c in batch.column("initials").to_pylist()]
        columns = [batch.column("conv_id"), batch.column("place"), pa.array(last, pa.int32()), pa.array(tables, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "last", "costs"])


def _meet(fragments: pd.DataFrame) -> pd.DataFrame:
    """The states in which one conversation's best edits pass its fragments' borders."""
    fragments = fragments.sort_values("place")
    tables = []
    for flat in fragments["costs"]:
        pairs = [(int(flat[i]), int(flat[i + 1])) for i in range(0, 32, 2)]
        tables.append([{t: pairs[4 * s + t] for t in range(4) if pairs[4 * s + t][0] >= 0} for s in range(4)])
    reached = [_only(START)]
    for table in tables:
        reached.append(_reached(reached[-1], table)[1])
    ends = tuple(INSERT * len(t) for t in _TAIL)
    states = [crossing(reached[-1], ends)]
    for table, vector in zip(reversed(tables), reversed(reached[:-1])):
        least = [min(c + ends[t] for t, (c, _) in options.items()) for options in table]
        ends = tuple(c - min(least) for c in least)
        states.append(crossing(vector, ends))
    states.reverse()
    return pd.DataFrame(
        {
            "conv_id": fragments["conv_id"],
            "place": fragments["place"],
            "entry": states[:-1],
            "leave": states[1:],
            "previous": [-1, *fragments["last"].iloc[:-1]],
            "final": [False] * (len(fragments) - 1) + [True],
        }
    )


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    legal = {(0, 1), (1, 2), (2, 1)}
    for batch in batches:
        rows = []
        names = ("initials", "codes", "roles", "texts", "entry", "leave", "previous", "final")
        for initials, codes, roles, texts, entry, leave, previous, final in zip(*(batch.column(c).to_pylist() for c in names)):
            whole = entry is None
            entry = START if whole else entry
            audit = least_audit(codes, entry, None if whole else leave)
            if final:
                audit += _TAIL[leave]
            cost, turns = apply_audit(audit, codes, roles, texts, entry)
            if not whole and previous >= 0:
                initials = bytes([previous]) + initials
            illegal = sum(pair not in legal for pair in zip(initials, initials[1:]))
            cut = sum(CUT <= c < BLANK for c in codes)
            rows.append((whole, codes.count(BLANK), codes.count(DUPLICATE), cut, illegal, cost, audit, turns))
        kinds = (pa.bool_(), *(pa.int64() for _ in _COUNTS), pa.string(), _TURNS)
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("place"), *columns], names=["conv_id", "place", "whole", *_COUNTS, "audit", "turns"]
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    Turns are taken in order of `turn`, those without one first, then of role and text. A null role or text reads
    as one space. A turn is blank without any character but white space, a duplicate if role and text stood earlier
    in the conversation, and truncated if it does not end in `.`, `!` or `?`; the first of these counts. Blank and duplicate
    turns are deleted. The others are kept (free), given the role user or assistant (1) or deleted (2), empty turns are
    inserted (5), and a truncated turn that stays costs 5 more. Roles are known by their first letter.

    Returns one row per fragment, which for all but very long conversations is the `whole` conversation:
    `conv_id`, `place` (orders the fragments), the numbers of `blank`, `duplicate` and `truncated` turns and of `illegal`
    neighbours, `cost`, `audit` (a letter for each edit: Keep, Rerole, Delete, Insert) and the repaired `turns`.
    Rows without a `conv_id` belong to no conversation and are left out. Other columns are not read.
    """
    order = ["conv_id", "at", "role", "text"]
    coded = _coded(turns)
    spread = coded.repartitionByRange("conv_id", "at", "role", F.left("text", F.lit(40))).sortWithinPartitions(*order)
    placed = spread.withColumn("place", F.monotonically_increasing_id())
    packed = "conv_id long, place long, initials binary, codes binary, roles array<string>, texts array<string>"
    fragments = stage(placed.select(*order, "initial", "code", "place").mapInArrow(_pack, packed))
    several = fragments.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    tables = fragments.join(stage(several), "conv_id", "left_semi").select("conv_id", "place", "initials", "codes")
    tables = tables.mapInArrow(_cost_tables, "conv_id long, place long, last int, costs array<long>")
    borders = tables.groupBy("conv_id").applyInPandas(
        _meet, "conv_id long, place long, entry int, leave int, previous int, final boolean"
    )
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return fragments.join(stage(borders), ["conv_id", "place"], "left").mapInArrow(
        _repair, f"conv_id long, place long, whole boolean, {counts}, audit string, turns array<struct<role: string, text: string>>"
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair_conversations`: its counts, its audit and a digest of the repaired turns.

    The digest is the SHA-256 of the turns as `role:text`, joined by line feeds. Long conversations are hashed fragment by
    fragment as they stream past, so that none is ever held as a whole.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    whole = repaired.where("whole").select("conv_id", *_COUNTS, "audit", F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"))
    names = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, counts, audits, digest, begun = None, None, None, None, False

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, (conv, *counts, "".join(audits), digest.hexdigest())))])

        for batch in batches:
            for part in batch.to_pylist():
                if part["conv_id"] != conv:
                    if conv is not None:
                        yield row()
                    conv, counts, audits, digest, begun = part["conv_id"], [0] * len(_COUNTS), [], hashlib.sha256(), False
                counts = [n + part[c] for n, c in zip(counts, _COUNTS)]
                audits.append(part["audit"])
                for turn in part["turns"]:
                    digest.update(("\n" * begun + turn["role"] + ":" + turn["text"]).encode())
                    begun = True
        if conv is not None:
            yield row()

    parts = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return whole.unionByName(parts.mapInArrow(add, whole.schema))
