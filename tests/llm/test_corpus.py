"""Corpus-wide operators against plain Python over small tables, odd rows included."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from squeezelab.llm import maintext, ngramlm, passages, vectordup
from tests.llm.rows import documents, frame


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_passages(rows, length):
    seen = collections.Counter(tuple(w[i : i + length]) for w in (words(r[1]) for r in rows) for i in range(len(w) - length + 1))
    out = collections.Counter()
    for i, text, *_ in rows:
        w = words(text)
        gone = {p + k for p in range(len(w) - length + 1) if seen[tuple(w[p : p + length])] > 1 for k in range(length)}
        out[i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)] += 1
    return out


@pytest.mark.parametrize("length", [35, 14])
def test_repeated_passages(spark, length):
    rng = random.Random(length)
    rows = documents()
    for k in range(150):  # two letters only: runs, periodic text and very many partial repeats
        text = " ".join(rng.choices("ab", weights=[9, 1], k=rng.randint(1, 120)))
        rows.append((1000 + k, text, None, None, 1))
    got = passages.drop_repeated_passages(frame(spark, rows), length).collect()
    assert collections.Counter(map(tuple, got)) == expected_passages(rows, length)


def test_equal_passages_share_a_phrase_of_symbols():
    """Whatever stands around them; and the phrase comes from a round, not from single words."""
    rng = np.random.default_rng(3)
    for _ in range(50):
        passage = rng.integers(1, 40, 35).astype(np.uint64)
        keys = set()
        for before in (0, 7, 60):
            text = np.concatenate([rng.integers(1, 40, before), passage, rng.integers(1, 40, 20)]).astype(np.uint64)
            _, begin, count, key, _ = passages._anchors(text, np.array([0, len(text)]), 35)
            keys |= set(key[(begin <= before) & (before < begin + count)].tolist())
        assert len(keys) == 1
        assert keys.pop() >> 58 < passages.ROUNDS


def test_text_scores(spark):
    rows = documents()
    docs = frame(spark, rows)
    train = "doc_id IS NOT NULL AND crc32(cast(doc_id AS string)) % 10 != 0"
    from pyspark.sql import functions as F

    model = ngramlm.fit_ngrams(docs.where(train), F.expr("crc32(cast(doc_id AS string)) % 10 = 1"))
    got = ngramlm.score_texts(docs, model).collect()

    def lower(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    counts = collections.Counter()
    for i, text, *_ in rows:
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update([*words(lower(text)), ""])
    total, distinct = sum(counts.values()), len(counts)
    expected = collections.Counter()
    for i, text, *_ in rows:
        own = [*words(lower(text)), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        expected[i, len(own), sum(counts[w] > 0 for w in own), total, round(base, 6)] += 1
    assert collections.Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert all(r.score < 0 for r in got)


@pytest.mark.parametrize("at_hand", [None, 20, 0])
def test_scores_use_every_pair_of_words(spark, monkeypatch, at_hand):
    """Also those that are a few millionths of all, and however many counts each task has at hand."""
    from pyspark.sql import functions as F

    if at_hand is not None:
        monkeypatch.setattr(ngramlm, "WORDS_AT_HAND", at_hand)
        monkeypatch.setattr(ngramlm, "PAIRS_AT_HAND", at_hand)
    rows = documents() + [(5000, "word " * 300_000, None, None, 1)]
    docs = frame(spark, rows)
    model = ngramlm.fit_ngrams(docs, F.col("doc_id") % 5 == 1)
    texts = [(i, [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]) for i, t, *_ in rows]
    count = collections.Counter(w for _, t in texts for w in t)
    pairs = collections.Counter(p for _, t in texts for p in zip(["", *t], t))
    total = sum(count.values())

    def chance(before, word):
        w = model.weights[int(math.log2(count[before])) + 1]
        return w[0] * pairs[before, word] / count[before] + w[1] * count[word] / total + w[2] / (len(count) + 1)

    expected = sorted((i or -1, len(t), sum(math.log10(chance(*p)) for p in zip(["", *t], t))) for i, t in texts)
    got = sorted((r.doc_id or -1, r.n_tokens, r.score) for r in ngramlm.score_texts(docs, model).collect())
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in expected], rel=1e-6)


def test_rare_words_score_alike_in_the_task_and_by_the_join(spark, monkeypatch):
    docs = frame(spark)
    from pyspark.sql import functions as F

    def scores():
        model = ngramlm.fit_ngrams(docs, F.col("doc_id") % 5 == 0)
        return sorted((r.doc_id or -1, r.n_known, r.base_score, r.score) for r in ngramlm.score_texts(docs, model).collect())

    near = scores()
    monkeypatch.setattr(ngramlm, "WORDS_AT_HAND", 30)
    monkeypatch.setattr(ngramlm, "PAIRS_AT_HAND", 30)
    far = scores()
    assert [(a, b, round(c, 6), round(d, 3)) for a, b, c, d in near] == [(a, b, round(c, 6), round(d, 3)) for a, b, c, d in far]


def test_only_words_that_tasks_lack_are_looked_up(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(ngramlm, "WORDS_AT_HAND", 30)
    model = ngramlm.fit_ngrams(frame(spark), F.col("doc_id") % 5 == 0)
    rare = {r.word for r in model.rare_words.collect()}
    at_hand = set(model.words.view("int64").tolist())
    assert 0 < len(at_hand) <= 30 and not rare & at_hand
    assert len(rare) + len(at_hand) == model.distinct


def test_held_out_texts_score_above_the_base(spark, data_root):
    """On documents that taught nothing, the mixture beats the plain word shares."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = ngramlm.score_texts(docs.where(fold == 0), ngramlm.fit_ngrams(docs.where(fold != 0), fold == 1))
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    rows, bases = [], rng.normal(size=(12, 8))
    for i in range(300):
        v = bases[i % 12] + rng.normal(size=8) * rng.choice([0.02, 0.07, 0.5])
        rows.append((i, [float(np.float32(x)) for x in v * rng.choice([1, 3])], int(rng.integers(0, 3))))
    rows += [(400 + k, rows[0][1], rows[0][2]) for k in range(30)]
    rows += [(500, None, 1), (501, [0.0] * 8, 1), (502, rows[0][1], None), (503, [float("nan")] * 8, 1), (504, [1.0, None], 1)]
    rows += [(505, [], 1), (506, [float("inf")] + [1.0] * 7, 1), (507, [1.0, 2.0], 1), (508, [2.0, 4.0], 1), (None, rows[0][1], rows[0][2])]
    got = {r.vec_id: tuple(r) for r in vectordup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [(i, np.array(v, float), k) for i, v, k in rows if i is not None and v and k is not None and None not in v]
    good = [(i, v / np.linalg.norm(v), k) for i, v, k in good if np.isfinite(v).all() and v.any()]
    links = {(i, j) for i, v, k in good for j, w, m in good if i != j and k == m and len(v) == len(w) and v @ w >= 0.98}
    root = {r[0]: r[0] for r in rows if r[0] is not None}
    for _ in range(len(root)):
        before = dict(root)
        for i, j in links:
            root[i] = min(root[i], root[j])
        if root == before:
            break
    n = collections.Counter(i for i, _ in links)
    expected = {i: (i, n[i], root[i], root[i] == i) for i in root} | {None: (None, 0, None, True)}
    assert got == expected


def test_partners_lie_within_few_comparisons():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 6)).repeat(25, axis=0) + rng.normal(size=(1000, 6)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.linalg.norm(x - vectordup._far_apart(list(x), 1)[0], axis=1)
    x, near = x[np.argsort(near)], np.sort(near)
    compared = np.zeros((1000, 1000), dtype=bool)
    for strip, stretch in vectordup.partner_ranges(near, np.arange(1000), 0.2):
        compared[strip, stretch] = True
    assert compared[np.linalg.norm(x[:, None] - x[None], axis=2) <= 0.2].all()
    assert compared.mean() < 0.6


def test_blocks_of_one_cell_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.normal(size=8)
    rows = [(i, [float(x) for x in base + rng.normal(size=8) * 0.15], 1) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    whole = sorted(map(tuple, vectordup.similar_vectors(table).collect()))
    monkeypatch.setattr(vectordup, "BLOCK", 20)
    assert sorted(map(tuple, vectordup.similar_vectors(table).collect())) == whole


#: A page made up for the test, with furniture of many kinds around and inside its text.
PAGE = """<html><head><title>Not text</title><style>p{x:1}</style></head><body>
<header class="masthead"><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make things better for you, dear reader of pages.</p></div>
<ARTICLE{mark}><h1>A title &amp; more</h1><p>First   paragraph with <b>bold</b> words<br>and a &#8364; sign that goes on for a while.
<p>Second paragraph, which also has quite a few words in it &copy; us.</p><script>var t="</p>";</script>
<aside><p>Also read this other story about something else.</p></aside><p>Third one closes the text with some more words.</ARTICLE{end}>
<section id="comments"><p>Reader says: I do not agree with any of these words at all.</p></section>
<form><label>Name</label><input><button>Send</button></form><footer>&copy; someone &middot; imprint</footer></body></html>"""
TEXT = (
    "A title & more\n\nFirst paragraph with bold words and a € sign that goes on for a while.\n\n"
    "Second paragraph, which also has quite a few words in it © us.\n\nThird one closes the text with some more words."
)


def test_main_text(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    model = maintext.fit_page_model(pages)
    marked = PAGE.replace("ARTICLE{mark}", "article").replace("ARTICLE{end}", "article")
    plain = PAGE.replace("ARTICLE{mark}", 'div class="x1"').replace("ARTICLE{end}", "div")
    rows = [(1, "u", marked), (2, "u", plain), (3, None, None), (4, "u", ""), (None, "u", marked), (6, "u", "<nav>"), (7, "u", "&lt")]
    got = maintext.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()
    texts = [r.text for r in got]
    assert texts[0] == TEXT and texts[1] == TEXT and texts[4] == TEXT
    assert texts[2] == texts[3] == texts[5] == ""
    assert all(r.n_chars == len(r.text) for r in got)
    for r in pages.join(maintext.extract_main_text(pages, model).select("page_id", "text"), "page_id").collect():
        inside = re.search("<article>(.*?)(?:</article>|$)", r.html, re.S)[1]
        blocks = (" ".join(re.sub("<br>", " ", b).split()) for b in re.split("</?(?:p|h1)>", re.sub("</?b>", "", inside)))
        assert r.text == "\n\n".join(maintext.html.unescape(b) for b in blocks if b)


ARTICLE = """<body><nav><a href="/">Home</a></nav><article><h1 class="a"">Title of it</h1><p title='x>y'>One long paragraph, with quite a few words in it.</p>
First line<hr>second line<div></div>third line<figure><img src=x><figcaption>A caption</figcaption></figure>
<table><tr><td>Cell 1<td>Cell 2</table><p><a href="/b">A paragraph that is nothing but a link</a></p>
<div class="share-links"><a href="/c">Share this</a></div><p id="unclosed>Last words of the article.</p></article><footer>Imprint</footer></body>"""


def test_main_text_keeps_every_word_of_the_article(spark, data_root):
    """An article made up for the test, with stray quotes, rules, captions, cells and links."""
    model = maintext.fit_page_model(spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")))
    blocks = ["Title of it", "One long paragraph, with quite a few words in it.", "First line", "second line", "third line", "A caption"]
    blocks += ["Cell 1", "Cell 2", "A paragraph that is nothing but a link", "Last words of the article."]
    assert maintext.main_text(ARTICLE, model).split("\n\n") == blocks


def test_pages_without_any_marked_text_teach_nothing(spark):
    plain = PAGE.replace("ARTICLE{mark}", "div").replace("ARTICLE{end}", "div")
    with pytest.raises(ValueError, match="no page marks"):
        maintext.fit_page_model(spark.createDataFrame([(1, "u", plain)], "page_id long, url string, html string"))


def test_marginals_are_exact():
    """Messages against the sum over all labellings of a small tree."""
    import itertools

    page = maintext.parse("<div><p>some text</p><ul><li><a href=x>link</a></li></ul></div><p>more</p>")
    rng = random.Random(2)
    keys = {k for f in maintext.features(page) for k in f} | {"page"}
    keys |= {f"under {kind} {v}" for kind in ("plain", "furniture") for v in (0, 1)}
    model = {k: [math.log(rng.uniform(0.1, 1)), math.log(rng.uniform(0.1, 1))] for k in sorted(keys)}
    chance, total, n = [0.0] * len(page.tags), 0.0, len(page.tags)
    for label in itertools.product((0, 1), repeat=n):
        w = model["page"][label[0]] + sum(model[k][v] for f, v in zip(maintext.features(page), label) for k in f)
        w = math.exp(w + sum(model[f"under {maintext.relations(page)[i]} {label[page.parents[i]]}"][label[i]] for i in range(1, n)))
        total += w
        for i, v in enumerate(label):
            chance[i] += w * v
    assert maintext.marginals(page, model) == pytest.approx([c / total for c in chance])


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    docs = frame(spark).where("false")
    assert passages.drop_repeated_passages(docs).count() == 0
    model = ngramlm.fit_ngrams(docs, F.lit(True))
    assert ngramlm.score_texts(docs, model).count() == 0
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in ngramlm.score_texts(frame(spark), model).collect())
    assert vectordup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert maintext.extract_main_text(pages, maintext.fit_page_model(pages)).count() == 0
