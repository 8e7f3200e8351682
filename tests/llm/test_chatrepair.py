"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from squeezelab.llm import chatrepair, jobs

SPACE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string, code string, place string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        if not text.strip(SPACE):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least (cost, audit) and the result, by trying edits in order of cost and audit."""
    kinds = faults(turns)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, list(out)
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(queue, (cost + 5, audit + "I", at, role[0], (*out, (role, ""))))
        if at == len(turns):
            continue
        own, text = turns[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state, out))
        if kinds[at] in ("blank", "duplicate"):
            continue
        more = 5 if kinds[at] == "truncated" else 0
        for role, edit, price in ((own, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
            if (state, role[:1]) in NEXT:
                heapq.heappush(queue, (cost + price + more, audit + edit, at + 1, role[0], (*out, (role, text))))


def expected(rows):
    """By conversation: counts, cost, audit and digest."""
    by_id: dict = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turn = float("-inf") if turn is None else turn
            by_id.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in by_id.items():
        turns = [t[1:] for t in sorted(turns)]
        kinds = faults(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        cost, audit, left = cheapest(turns)
        counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")] + [sum(p not in ("su", "ua", "au") for p in pairs)]
        out[conv] = (*counts, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())
    return out


def conversations(seed, n, longest):
    rng, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, "s", ""])
            text = rng.choice(["Yes.", "No!", "What?", "well", "", " \t", None, f"Turn {turn}.", f"Cut {turn}", f"Ends. {turn}? \n", "é."])
            rows.append((conv, rng.choice([turn, turn, turn, None, 3]), role, text, "x", "y"))
    return rows + rows[:20] + [(None, 1, "user", "No id.", "x", "y")]


@pytest.mark.parametrize("fragment", [2000, 3])
def test_repair_matches_search(spark, monkeypatch, fragment):
    """Whether conversations are in one piece or cut into fragments of three turns."""
    monkeypatch.setattr(chatrepair, "FRAGMENT_TURNS", fragment)
    rows = conversations(1, 300, 14)
    found = chatrepair.conversation_digests(chatrepair.repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows)
    assert len(found) == 300


def test_least_audit_of_random_codes():
    """The halves of long conversations fit together: the cost is the least and all cheaper prefixes are ruled out."""
    rng = random.Random(4)
    text = {0: "Fine {}.", 4: "Cut {}"}
    for _ in range(400):
        codes = bytes(rng.choice([0, 1, 2, 3, 1, 2, 4, 5, 6, 7, 8]) for _ in range(rng.randint(0, 12)))
        turns = [("" if c == 8 else ["system", "user", "assistant", "tool"][c % 4], "" if c == 8 else text[c // 4 * 4].format(i)) for i, c in enumerate(codes)]
        audit = chatrepair.least_audit(codes)
        assert (chatrepair.apply_audit(audit, codes, *zip(*turns))[0] if turns else 0, audit) == cheapest(turns)[:2]


def test_one_long_conversation_is_spread_over_tasks(spark):
    turns = spark.range(30_000).select(
        F.lit(7).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"),
    )
    repaired = chatrepair.repair_conversations(turns.where("id != 20001"))
    assert repaired.count() >= 15
    row = chatrepair.conversation_digests(repaired).first()
    audit = "K" * 20_000 + "D" + "K" * 9998
    assert (row.conv_id, row.cost, row.audit) == (7, 2, audit)


def test_conversations_without_turns(spark):
    rows = conversations(2, 20, 5)
    turns = spark.createDataFrame(rows, SCHEMA)
    kept = turns.where("conv_id % 2 = 0")
    found = {r.conv_id: r for r in jobs.conversation_repairs(kept, turns.where("conv_id IS NOT NULL")).collect()}
    assert set(found) == set(range(20))
    empty = hashlib.sha256(b"").hexdigest()
    assert all(tuple(found[c][1:]) == (0, 0, 0, 0, 0, 0, "", empty) for c in range(1, 20, 2))
    for conv, own in expected(rows).items():
        if conv % 2 == 0:
            numbers = {r[1] for r in rows if r[0] == conv} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            assert tuple(found[conv][1:]) == (gaps, *own)
    assert chatrepair.repair_conversations(turns.where("false")).count() == 0
