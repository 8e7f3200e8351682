"""The corpus pipeline, stage by stage, over documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from squeezelab.llm import jobs, pieces
from tests.llm.rows import SCHEMA, sentence


def test_stages_act_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(8)
    shared, item = "This line stands in ever so many documents", sentence(rng, 40)
    texts = [sentence(rng, rng.randint(60, 90)) for _ in range(40)]
    texts[1] = texts[0] + " end"
    for i in range(2, 6):
        texts[i] += "\n" + shared
    texts[6] = f"{texts[6]} {item} {texts[7]}"
    texts += [None, "", "123 456", "Это совсем другой язык, которого здесь никто не учил. " * 9]
    rows = [(i, t, "en" if i < 40 else None, "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = jobs.read(spark, str(tmp_path), "documents"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(stage(spark, docs, str(tmp_path)))
        left.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.columns[: len(columns)] == columns
    languages, lines, groups, clean, encoded = left
    assert set(languages) == set(range(40))
    assert [i for i, t in lines.items() if shared in t] == [5] and set(lines) == set(languages)
    assert len({0, 1} & set(groups)) == 1 and len(groups) == 39
    assert set(groups) - set(clean) == {6} and clean == encoded
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r.decoded == r.text for r in pieces.decode_pieces(docs, vocabulary).collect())
