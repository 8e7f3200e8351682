"""Runnable jobs over the raw tables: each takes a session and the folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.llm import chatrepair, decontaminate, langid, linededup, maintext, neardup, ngramlm, passages, pieces, secretscan, tokenstore, vectordup, wordruns
from squeezelab.workspace import run_dir, table_path


def read(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(raw_dir, name))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(n: int):
    """Whether the checksum of a document's id leaves no remainder by `n`: the held-out documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == 0, F.lit(False))


def sampled_pieces(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One sampled piece segmentation per document, and whether decoding gives back the text."""
    vocabulary = pieces.load_pieces(tokenizer("piece_bpe_32k.model"))
    docs = read(spark, raw_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


def benchmark_leaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per document the benchmark items it contains, as they are or re-parameterised."""
    docs = read(spark, raw_dir, "documents")
    found = decontaminate.benchmark_matches(docs, read(spark, raw_dir, "benchmark"))
    items = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (
        docs.select("doc_id")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        )
    )


def language_predictions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the held-out fold."""
    docs = read(spark, raw_dir, "documents").select("doc_id", "text", "lang")
    model = langid.fit_languages(docs.where(~in_fold(5)))
    predicted = langid.predict_languages(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", in_fold(5).alias("held_out"), "lang_pred", "score", "accepted")


def token_file_digests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Encode all documents, write their token ids, and describe each document from the files."""
    path = f"{run_dir(spark, 'tokens')}/blocks"
    docs = read(spark, raw_dir, "documents")
    tokenstore.write_tokens(docs, tokenizer("byte_bpe_50k.json"), 2, path)
    return tokenstore.read_digests(spark, path)


def near_duplicate_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs have a similarity of 0.8 or more."""
    return neardup.near_duplicates(read(spark, raw_dir, "documents"), width=2, percent=80)


def repeated_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document without the lines it shares with many others, as counts and a digest."""
    docs = read(spark, raw_dir, "documents").select("doc_id", "text")
    return linededup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Main text of every web page, by a model learned from the pages that mark theirs."""
    pages = read(spark, raw_dir, "pages")
    return maintext.extract_main_text(pages, maintext.fit_page_model(pages))


def text_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How probable every document is under a word model learned from those outside the held-out fold."""
    docs = read(spark, raw_dir, "documents").select("doc_id", "text")
    teaching = docs.where(~in_fold(10))
    model = ngramlm.fit_ngrams(teaching, F.crc32(F.col("doc_id").cast("string")) % 10 == 1)
    scored = ngramlm.score_texts(docs, model)
    return scored.select("doc_id", in_fold(10).alias("held_out"), *(c for c in scored.columns if c != "doc_id"))


def similar_embeddings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.98 or more."""
    return vectordup.similar_vectors(read(spark, raw_dir, "embeddings"))


def repeated_passages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that stand in another place too, as counts and a digest."""
    rest = passages.drop_repeated_passages(read(spark, raw_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its periodic word runs, the strongest one, and digests of all runs and of the rest."""
    found = wordruns.word_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every one of the `conversations`, and the cheapest repair of its `turns`."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    repaired = chatrepair.conversation_digests(chatrepair.repair_conversations(turns))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conversations.select("conv_id")
        .distinct()
        .join(gaps, "conv_id", "left")
        .join(repaired, "conv_id", "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )


def secret_spans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest of the certain forms, and all spans as text."""
    found = secretscan.scan_secrets(read(spark, raw_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kind(*secretscan.BASE)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secretscan.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
