"""Repeated lines across documents, in DataFrame functions only.

Lines are exploded and hashed, the distinct documents of each hash are counted, and lines over the
threshold are dropped everywhere but in one document. Only hashes and ids are shuffled for that; the
texts move once, to meet the positions that each of them keeps.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.sources.sinks import stage

ASCII_SPACE = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone. A text of ASCII characters takes the faster built-in, with the same result."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer ASCII white space, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(ASCII_SPACE)))


def _hash(key: Column) -> list[Column]:
    """128 bits, so that different lines stay apart over trillions of them."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """`docs` with the lines that many documents share taken out of `text`.

    A line whose key (see `line_key`) has at least `min_chars` characters and stands in at least
    `min_docs` documents is dropped from every document but the one with the largest `doc_id`, where
    all its copies stay. The other lines keep their order, joined by newlines.

    Adds `n_lines` (before dropping) and `n_dropped`; columns of those names in the input are
    replaced, all others stay. A null or empty text is one empty line and becomes an empty text. Rows
    that repeat a `doc_id` count as one document. A row without `doc_id` counts for nothing and keeps
    its lines.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_lines", "n_dropped")]
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"), F.struct(F.lit(0), *others).alias("others")
    )
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", *_hash(F.col("key")))
    )
    repeated = stage(  # written, so that Spark can split a line that very many documents hold
        lines.select("h1", "h2", "doc_id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    dropped = (
        lines.join(repeated, ["h1", "h2"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    split = F.split("text", "\n")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The lines are bound to a variable: used as an expression, they would be split again for each line kept.
    rest = F.get(F.transform(F.array(split), without_dropped), F.lit(0))
    columns = {
        "doc_id": F.col("doc_id"),
        "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest),
        **{c: F.col("others").getField(c) for c in others},
    }
    return docs.join(dropped, ["doc_id", "text_hash"], "left").select(
        *(columns[c].alias(c) for c in order),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
