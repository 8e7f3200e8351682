"""Document operators against plain Python over small texts, odd ones included."""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squeezelab.llm import decontaminate, langid, linededup, neardup, pieces, tokenstore
from squeezelab.llm.textarrays import byte_range_hashes, text_bytes
from tests.llm.rows import documents, frame

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected_lines(rows):
    docs = {}
    for i, text, *_ in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                docs.setdefault(lower(line.strip(SPACE)), set()).add(i)
    hot = {k: max(v) for k, v in docs.items() if len(k) >= 20 and len(v) >= 3}
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or hot.get(lower(x.strip(SPACE)), i) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return collections.Counter(out)


def test_repeated_lines(spark):
    got = linededup.drop_repeated_lines(frame(spark)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert collections.Counter(map(tuple, got)) == expected_lines(documents())
    assert sum(r.n_dropped for r in got) > 5


def test_lines_of_a_very_long_text(spark):
    lines = [f"this is line number {i} of a long text" for i in range(100_000)]
    lines[5::1000] = ["the same line stands in all the texts"] * 100
    rows = [(i, "\n".join(lines) if i == 0 else lines[5], None, None, 1) for i in range(4)]
    found = linededup.drop_repeated_lines(frame(spark, rows)).where("doc_id = 0").first()
    assert (found.n_lines, found.n_dropped) == (100_000, 100)
    assert found.text == "\n".join(x for x in lines if x != lines[5])


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def expected_groups(rows, width):
    sets = [(i, shingle_set(t, width)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return collections.Counter(
        (i, len(shingle_set(t, width)), None if i is None else find(i), i is None or find(i) == i) for i, t, *_ in rows
    )


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(spark, width):
    got = neardup.near_duplicates(frame(spark), width).collect()
    assert collections.Counter(map(tuple, got)) == expected_groups(documents(), width)


def test_chains_of_similar_texts_across_blocks(spark, monkeypatch):
    """Windows sliding over one stream of words: neighbours are similar, distant ones only through others."""
    monkeypatch.setattr(neardup, "BLOCK", 7)
    short = [" ".join(f"w{k}" for k in range(3 * i, 3 * i + 60)) for i in range(40) if i % 16 > 2]
    long = [" ".join(f"v{k}" for k in range(50 * i, 50 * i + 600)) for i in range(30) if i % 11 > 1]
    rows = [(i * 37 % 101, text) for i, text in enumerate(short + long)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    expected = expected_groups(rows, 2)
    assert 1 < sum(kept for *_, kept in expected) < len(rows) / 2
    assert collections.Counter(map(tuple, got)) == expected


def test_sampled_pieces_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = pieces.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    docs = frame(spark)
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.decoded == (r.text or "")
        assert library.decode(list(r.piece_ids)) == (r.text or "") or "▁" in r.text
    again = pieces.encode_pieces(docs.repartition(7), vocabulary).collect()
    assert {(r.doc_id, r.text, tuple(r.piece_ids)) for r in rows} == {(r.doc_id, r.text, tuple(r.piece_ids)) for r in again}
    other = pieces.encode_pieces(docs, vocabulary, seed=1).collect()
    assert {tuple(r.piece_ids) for r in rows} != {tuple(r.piece_ids) for r in other}


def test_finding_pieces_reads_no_byte_once_per_piece_length(monkeypatch):
    """Only the parts of a text are hashed, each byte once, however many lengths the pieces have."""
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    hashed = []

    def counted(data, starts, ends):
        hashed.append(int((ends - starts).sum()))
        return byte_range_hashes(data, starts, ends)

    monkeypatch.setattr(pieces, "byte_range_hashes", counted)
    text = "international understanding of öffentliche 漢字 \n" * 50
    data, bounds = text_bytes(pa.array([text, "", "bread"]))
    ids, of = pieces.sample_segmentations(data, bounds, np.arange(3, dtype=np.uint64), vocabulary)
    spelled = [b"".join(vocabulary.data[vocabulary.bounds[i] : vocabulary.bounds[i + 1]].tobytes() for i in ids[a:b]) for a, b in zip(of, of[1:])]
    assert spelled == [b" " + text.encode(), b"", b" bread"]
    assert sum(hashed) == len(data) + 2  # a space before each text that is not empty


def test_segmentations_follow_their_probability(spark):
    """Frequencies of all ways to cut one short word, against the products of their piece probabilities."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_pieces(path, flatness=0.5)
    spelled = {}
    for i, w in enumerate(vocabulary.weights):
        if w > 0.5 * pieces.BYTE_WEIGHT:
            spelled[vocabulary.data[vocabulary.bounds[i] : vocabulary.bounds[i + 1]].tobytes()] = (i, w)

    def cuts(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in spelled:
                i, w = spelled[rest[:n]]
                for more, total in cuts(rest[n:]):
                    yield (i, *more), w + total

    import math

    weights = {ids: math.exp(w) for ids, w in cuts(b" bread")}
    docs = spark.range(20000).selectExpr("id AS doc_id", "'bread' AS text")
    seen = collections.Counter(tuple(r.piece_ids) for r in pieces.encode_pieces(docs, vocabulary).collect())
    assert set(seen) <= set(weights)
    for ids, w in weights.items():
        assert abs(seen[ids] / 20000 - w / sum(weights.values())) < 0.02


def test_token_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = documents() + [(5, "a<|endoftext|> b  c \n d", None, None, 1)]
    tokenstore.write_tokens(frame(spark, rows), path, 2, str(tmp_path / "blocks"))
    got = sorted(map(tuple, tokenstore.read_digests(spark, str(tmp_path / "blocks")).collect()), key=lambda r: r[1])
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    start, expected = 0, []
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert got == expected


def test_tasks_share_the_words_they_have_met(monkeypatch):
    import numpy as np
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, learned = Tokenizer.from_str(definition), []
    learn = tokenstore.WordEncoder._learn
    monkeypatch.setattr(tokenstore.WordEncoder, "_learn", lambda self, data, hashes, *at: (learned.append(len(hashes)), learn(self, data, hashes, *at)))
    monkeypatch.setattr(tokenstore, "REMEMBERED", 7)
    tokenstore.word_encoder.cache_clear()
    for text, new in (("one two three two", 3), (" three two four", 1), ("one two", 0), (" five six seven eight", 4), ("one two", 2)):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, bounds = tokenstore.word_encoder(definition).encode(data, np.array([0, len(data)]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and bounds.tolist() == [0, len(ids)]
        assert sum(learned) == new
        learned.clear()


def test_packing_reads_any_range():
    import numpy as np

    for bits in (1, 7, 8, 13, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(np.uint32)
        packed = tokenstore.pack(ids, bits)
        assert len(packed) == 13 * bits
        for a, b in ((0, 101), (3, 4), (8, 16), (50, 101), (7, 7)):
            assert (tokenstore.unpack(packed, bits, a, b) == ids[a:b]).all()


def test_benchmark_matches(spark):
    """Questions made up for the test: as they are, with other values, with values mixed up, and unrelated."""
    ask = "A farmer named {} buys {} kg of apples and {} kg of pears. Later the farmer named {} sells {} kg of apples again, says {}."
    filler = "some words stand before and after it in the text"
    question = ask.format("Anna", 5, 7, "Anna", 5, "Anna")
    plain = " ".join("alpha beta gamma delta epsilon zeta eta theta".split())
    docs = [
        (1, f"{filler} {question} {filler}", None, None, 1),
        (2, f"{filler}. {ask.format('Boris', 12, 9, 'Boris', 12, 'Boris')} {filler}", None, None, 1),
        (3, f"{filler}. {ask.format('Boris', 12, 9, 'Carla', 13, 'Denis')} {filler}", None, None, 1),
        (4, f"{filler} {filler}", None, None, 1),
        (5, f"{plain} {filler}", None, None, 1),
        (6, None, None, None, 1),
        (7, "", None, None, 1),
        (None, question, None, None, 1),
        (1, f"{filler} {question} {filler}", None, None, 1),
        (8, "alpha beta gamma delta", None, None, 1),
    ]
    items = spark.createDataFrame([(10, question), (11, plain), (12, "too short"), (13, None), (None, plain)], "item_id long, text string")
    found = decontaminate.benchmark_matches(frame(spark, docs), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 10), (2, 10), (5, 11)}


def test_forms_of_numbers_and_names(spark):
    """A question made up for the test, copied with values of another form, and with one of two equal numbers changed."""
    ask = "The shop of {} sells {} boxes of tea on every market day and {} boxes of tea on every other day, so how many boxes does {} sell in a week of the year with only {} of them left for the storehouse at the river"
    question = ask.format("Anna", 12, 7, "Anna", 7)
    texts = [ask.format("Anna Maria Lopez", "12.50", "1,250", "Anna Maria Lopez", "1,250"), ask.format("Anna", 12, 7, "Anna", 8), ask.format("Anna", 1, 2, "Boris", 3)[:90]]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontaminate.benchmark_matches(frame(spark, [(i, t, None, None, 1) for i, t in enumerate(texts)]), items)
    assert sorted(r.doc_id for r in found.collect()) == [0, 1]


def test_long_verbatim_parts_of_benchmark_items(spark):
    """An item made up for the test, of which documents hold a part: as it is, too short, and with another number."""
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    words[25] = "7"
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    parts = [words[20:33], words[20:32], [*words[20:25], "8", *words[26:33]], words[:12] + ["x"] + words[12:24]]
    docs = frame(spark, [(i, f"before it {' '.join(p)} after it", None, None, 1) for i, p in enumerate(parts)])
    assert decontaminate.benchmark_matches(docs, items).count() == 0
    assert [r.doc_id for r in decontaminate.benchmark_matches(docs, items, run=13).collect()] == [0]


def test_languages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = "crc32(cast(doc_id AS string)) % 5 = 0"
    model = langid.fit_languages(docs.where(f"NOT {held}"))
    rows = langid.predict_languages(docs.where(held), model).collect()
    right = [r.lang_pred == r.lang for r in rows if r.lang is not None]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted for r in rows) / len(rows) > 0.99
    odd = [(1, None), (2, ""), (3, "12 !?"), (4, "Это совсем другой язык, которого никто не учил. " * 9), (5, "的" * 500)]
    odd = langid.predict_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3
    assert not any(r.accepted for r in odd)


def test_empty_tables_and_clashing_columns(spark):
    """No rows at all, and input columns named like those that the operators add or use inside."""
    docs = frame(spark).where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_pieces(path)
    items = spark.createDataFrame([], "item_id long, text string")
    assert linededup.drop_repeated_lines(docs).count() == 0
    assert neardup.near_duplicates(docs).count() == 0
    assert pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary).count() == 0
    assert decontaminate.benchmark_matches(docs, items).count() == 0
    assert decontaminate.benchmark_matches(frame(spark), items).count() == 0
    with pytest.raises(ValueError):
        langid.fit_languages(docs)
    names = "pos line key h1 h2 n keeper text_hash _dropped n_lines sketch label component pivot words types hash item_id score no_letter piece_ids"
    extra = frame(spark).selectExpr("*", *(f"'x' AS {c}" for c in names.split()))
    got = linededup.drop_repeated_lines(extra)
    assert set(extra.columns) <= set(got.columns) and got.where("keeper = 'x' AND text_hash = 'x'").count() == extra.count()
    assert neardup.near_duplicates(extra).count() == extra.count()
    assert pieces.encode_pieces(extra, vocabulary).count() == extra.count()
    assert decontaminate.benchmark_matches(extra, items).count() == 0
    model = langid.fit_languages(extra)
    assert langid.predict_languages(extra, model).count() == extra.count()


def test_links_of_small_sets_share_a_list(spark):
    """Every pair of sets of up to 25 values with a similarity of 0.8 or more has a common key."""
    import random

    rng, rows = random.Random(3), []
    for pair in range(3000):
        union = sorted(rng.sample(range(10**6), rng.randint(4, 25)))
        odd = rng.sample(union, rng.randint(0, len(union) // 5))
        side = {x: rng.random() < 0.5 for x in odd}
        for keep in (True, False):
            rows.append((len(rows), pair, [x for x in union if side.get(x, keep) == keep]))
    sets = spark.createDataFrame(rows, "id long, pair long, sketch array<int>").selectExpr("*", "size(sketch) AS n_shingles")
    sets = sets.where("n_shingles > 3")
    lists = neardup.inverted_lists(sets)
    linked = lists.join(sets, "id").groupBy("pair", "key").agg(F.countDistinct("id").alias("n")).where("n = 2").select("pair")
    different = sets.groupBy("pair").agg(F.collect_set("sketch").alias("sets")).where("size(sets) = 2")
    assert different.count() > 1000 and different.join(linked, "pair", "left_anti").count() == 0
