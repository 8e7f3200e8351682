"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone market winter paper garden engine silver window bread north letter cloud island candle bridge".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """About 80 rows: plain texts, exact and near copies, shared lines and passages, odd texts, repeats, a null id."""
    rng = random.Random(seed)
    texts = ["\n".join(sentence(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 6))) for _ in range(30)]
    shared = "This line stands in MANY documents of the test"
    passage = sentence(rng, 60)
    texts += [texts[0]] * 4 + [texts[1].upper(), texts[2] + " end", "start " + texts[2]]
    texts += [t + "\n" + rng.choice(["", " \t"]) + shared.replace("MANY", rng.choice(["MANY", "many"])) for t in texts[3:9]]
    texts += [sentence(rng, 9) + " " + passage + " " + sentence(rng, 7) for _ in range(5)] + [passage, passage + " " + passage]
    copy = sentence(rng, 120).split()
    for _ in range(12):
        words = list(copy)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts += [None, "", " ", "\n\n", "one", "two words", "a b c d e", "a b c x d e", "a b c d", "x" * 3000, "word " * 900]
    texts += ["Élan ça und Übung ▁ 日本語 😀 \x00 tab\tend ", "nbsp here 　 wide", "\r\n mixed \x0b breaks \x85 \x1c here", "2024 12,5 %%%"]
    rows = [(i * 3, t, "en" if i % 7 else None, None, len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[40], (None, texts[0], None, None, 1), (None, None, None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
