"""Periodic word runs against a comparison of every word with those at every distance."""

from __future__ import annotations

import random
import re

from squeezelab.llm import wordruns
from tests.llm.rows import documents, frame

SCHEMA = "doc_id long, text string, runs string, n_words string"


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), []
    for q in range(1, n // 3 + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                end = i + q
                smaller = any(all(words[k] == words[k + d] for k in range(start, end - d)) for d in range(1, q) if q % d == 0)
                if end - start >= max(24, 3 * q) and not smaller:
                    runs.append((start, end - start, q))
                start = None
    runs.sort(key=lambda r: (r[0], r[2]))
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else None
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return n, runs, best, " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts(seed: int) -> list[str]:
    """Texts of few words that repeat what they said, some of them inside other loops."""
    rng, texts = random.Random(seed), []
    for _ in range(250):
        words: list[str] = []
        while len(words) < rng.randint(20, 160):
            if words and rng.random() < 0.4:
                at = rng.randrange(len(words))
                words += words[at : at + rng.randint(1, 14)] * rng.randint(1, 9)
            else:
                words += rng.choices("é b c dd e f".split(), k=rng.randint(1, 6))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def check(found, texts):
    for r in found:
        got = (r.n_words, [tuple(x) for x in r.runs], tuple(r.strongest) if r.strongest else None, r.text)
        assert got == expected(texts[r.doc_id])


def test_runs_match_brute_force(spark):
    texts = dict(enumerate(looping_texts(1)))
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    found = wordruns.word_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(texts) and sum(len(r.runs) for r in found) > 200
    check(found, texts)


def test_odd_rows(spark):
    rows = documents()
    found = wordruns.word_runs(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    check([r for r in found if r.doc_id is not None], texts)
    assert wordruns.word_runs(frame(spark).where("false")).count() == 0


def test_very_long_texts(spark):
    rng = random.Random(3)
    block = [str(rng.randrange(10**6)) for _ in range(40_000)]
    long = [" ".join(["word"] * 300_000), " ".join(block * 4), "x" * 3_000_000, " " * 2_000_000]
    found = wordruns.word_runs(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(0, 300_000, 1)], [(0, 160_000, 40_000)], [], []]
    assert [r.text for r in found] == ["word", " ".join(block), long[2], ""]
