"""From raw documents to training tokens: five stages, each working on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.llm import decontaminate, jobs, langid, linededup, neardup, pieces
from squeezelab.sources.sinks import stage


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; others are taken out."""
    model = langid.fit_languages(docs)
    return langid.predict_languages(docs, model).where("accepted").select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; a document left without text is taken out."""
    rest = linededup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = neardup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item and no 13 words in a row of one, as are left when lines were taken out."""
    found = decontaminate.benchmark_matches(docs, jobs.read(spark, sf_dir, "benchmark"), run=13)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with `piece_ids`, a sampled segmentation of each text."""
    return pieces.encode_pieces(docs, pieces.load_pieces(jobs.tokenizer("piece_bpe_32k.model")))


STAGES = [
    ("known languages", known_languages),
    ("unrepeated lines", unrepeated_lines),
    ("one of each group", one_of_each_group),
    ("free of benchmarks", free_of_benchmarks),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`; each result is written to the shared work folder and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
