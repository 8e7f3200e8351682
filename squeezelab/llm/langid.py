"""Language of a text by its nearest centroid among character n-gram vectors.

Texts become normalised TF-IDF vectors of byte 2- and 3-grams. Each language has a few centroids, found
by clustering its sample, so that one language may have several styles. A text gets the language of
the centroid with the smallest cosine distance, and is rejected when that distance is far beyond
those seen in training for texts of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.llm.textarrays import IS_SPACE, LOWER_ASCII, portions, text_bytes
from squeezelab.sources.sinks import stage

DIMENSIONS = 1 << 14
UNKNOWN = "und"

# ASCII bytes other than letters separate words; bytes of other characters count as letters.
_LETTER = LOWER_ASCII.copy()
_LETTER[[i for i in range(128) if not chr(i).isalpha()] + np.flatnonzero(IS_SPACE).tolist()] = 32


@dataclass
class LanguageModel:
    """Learned state: a weight per n-gram, the centroids with their languages, and distance limits by length."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray


def ngram_codes(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Hashed 2- and 3-grams of each row's bytes; runs of separators count as one space."""
    out = []
    letters = _LETTER[data]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        x = np.concatenate(([32], letters[a:b], [32])).astype(np.uint32)
        x = x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]
        two = x[:-1] * np.uint32(0x9E3779B1) + x[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(5) + x[2:] * np.uint32(0xC2B2AE35)
        out.append((np.concatenate((two, three)) * np.uint32(0x27D4EB2F)) >> np.uint32(18))
    return out


def _vector(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.log1p(np.bincount(codes, minlength=DIMENSIONS)) * weights
    return v / (np.linalg.norm(v) or 1.0)


def _length_class(n: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(n, 1)).astype(int), 31)


def fit_languages(labelled: DataFrame, per_language: int = 1000, clusters: int = 4) -> LanguageModel:
    """Learn from `doc_id`, `text` and `lang`; rows with a null or empty text or no `lang` teach nothing.

    The sample is bounded: at most `per_language` rows of each language, those with the smallest hash
    of their id, so it is the same in every run. The hash is even, so three times as many rows as needed lie under a limit
    that follows from a language's row count; only these are ranked. The labels are read first and only the chosen rows'
    texts. Each language is clustered in its own task. Raises ValueError if no row can teach.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    able = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text <> ''").select("doc_id", "lang")
    sizes = stage(able.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    chosen = stage(
        able.join(sizes, "lang")
        .where(place * F.col("n") <= 3 * per_language)
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                rows = [np.bincount(c, minlength=DIMENSIONS) for c in ngram_codes(*text_bytes(part.column("text")))]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang"),
                        pa.array([np.flatnonzero(r).astype(np.int32) for r in rows], pa.list_(pa.int32())),
                        pa.array([r[r > 0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    ],
                    names=["lang", "codes", "counts"],
                )

    texts = labelled.where("text <> ''").select("doc_id", "text").join(chosen, "doc_id")
    sample = stage(texts.select("lang", "text").mapInArrow(features, "lang string, codes array<int>, counts array<int>"))
    seen = sample.select(F.explode("codes").alias("code")).groupBy("code").count().collect()
    if not seen:
        raise ValueError("no labelled text to learn languages from")
    weights = np.zeros(DIMENSIONS)
    total = sample.count()
    for code, n in seen:
        weights[code] = np.log(1 + total / n)

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(frame), DIMENSIONS), dtype=np.float32)
        sizes = frame["counts"].map(np.sum).to_numpy()
        for row, codes, counts in zip(vectors, frame["codes"], frame["counts"]):
            row[codes] = np.log1p(counts) * weights[codes]
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        centres = vectors[[int(np.argmax(sizes))]]
        while len(centres) < min(clusters, len(vectors)):
            centres = np.vstack((centres, vectors[[int(np.argmin((vectors @ centres.T).max(axis=1)))]]))
        for _ in range(10):
            own = (vectors @ centres.T).argmax(axis=1)
            sums = np.vstack([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        near = (vectors @ centres.T).max(axis=1)
        lengths = _length_class(sizes)
        lows = [float(near[lengths == k].min()) if (lengths == k).any() else None for k in range(32)]
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centroid": list(centres.astype(float)), "lows": [lows] * len(centres)})

    learned = (
        sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<double>, lows array<double>").collect()
    )
    learned.sort(key=lambda r: (r["lang"], r["centroid"]))
    lows = np.array([[np.nan if x is None else x for x in r["lows"]] for r in learned])
    seen_lows = np.where(np.isnan(lows).all(axis=0), np.inf, np.nanmin(np.where(np.isnan(lows), np.inf, lows), axis=0))
    # A length without examples takes the limit of the next longer one that has some, else none at all.
    limits = np.minimum.accumulate(np.where(np.isinf(seen_lows), 1.0, seen_lows)[::-1])[::-1] / 2
    return LanguageModel([r["lang"] for r in learned], np.array([r["centroid"] for r in learned]), weights, limits)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred`, `score` (cosine to the nearest centroid, 0 to 1) and `accepted`.

    Columns of those names in the input are replaced, all others stay. A text that is null or has no
    letter gets "und", score 0, and is not accepted. `accepted` is false when the nearest centroid is
    less than half as similar as the most distant training text of that length.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    schema = docs.select(*own).schema
    blank = _blank_column(own)
    names = np.array(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                codes = ngram_codes(*text_bytes(part.column("text")))
                near = np.array([model.centroids @ _vector(c, model.weights) for c in codes]).reshape(len(codes), -1)
                best = near.argmax(axis=1)
                score = np.clip(near.max(axis=1), 0.0, 1.0)
                letters = np.logical_not(part.column(blank).to_numpy(zero_copy_only=False))
                good = letters & (score >= model.limits[_length_class(np.array([len(c) for c in codes]))])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in own),
                        pa.array(np.where(letters, names[best], UNKNOWN).tolist(), pa.string()),
                        pa.array(np.where(letters, score, 0.0)),
                        pa.array(good),
                    ],
                    names=[*own, "lang_pred", "score", "accepted"],
                )

    no_letter = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    out = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.select(*own, no_letter.alias(blank)).mapInArrow(run, out)


def _blank_column(taken: list[str]) -> str:
    name = "no_letter"
    while name in taken:
        name += "_"
    return name
