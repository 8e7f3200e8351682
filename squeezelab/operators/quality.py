"""Data-quality checks over the clean inputs, the marts and the written report.

Every check returns rows of (check, subject, observed, passed): `observed` is the measured value as
text, so one table can hold checks of any kind. Each check is one aggregation over its table; a
list of checks is a union of one-row (or few-row) frames, so nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squeezelab.defaults import (
    BASE_CURRENCY,
    CONTINUOUS_KIND,
    EXPOSURE_LABELS,
    FX_LABEL,
    FX_PLAUSIBLE_RANGE,
    REQUIRED_UNDERLYINGS,
)
from squeezelab.functions import as_text
from squeezelab.operators import ingest
from squeezelab.operators.combine import side_by_side
from squeezelab.schemas import CHECK_RESULT


def _row(check: str, subject: str, observed: Column, passed: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        F.lit(subject).alias("subject"),
        observed.cast("string").alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    ]


def _union(frames: Sequence[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    if not frames:
        if spark is None:
            raise ValueError("no checks to run")
        return spark.createDataFrame([], CHECK_RESULT)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_shape(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: at least one row and every required column. observed = row count."""
    frames = []
    for name, (df, required) in tables.items():
        has_columns = all(c in df.columns for c in required)
        n = F.count(F.lit(1))
        frames.append(df.agg(*_row("shape", name, n, (n > 0) & F.lit(has_columns))))
    return _union(frames)


def check_strict(fx: DataFrame, releases: DataFrame, series: DataFrame) -> DataFrame:
    """How many malformed dates and index values a strict ingest would stop at, repeated rows included."""
    cpi = ingest.malformed_cpi(releases, series)
    counted = {
        "fx.time_period": (ingest.fx_fields(fx), F.col("date").isNull()),
        "cpi.time_period": (cpi, F.col("bad_period")),
        "cpi.obs_value": (cpi, F.col("bad_value")),
    }
    return _union([df.agg(*_row("strict", subject, F.count_if(bad), F.count_if(bad) == 0)) for subject, (df, bad) in counted.items()])


def check_positive(columns: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per subject: the minimum non-null value is above zero (false when there is no value)."""
    frames = []
    for subject, (df, col) in columns.items():
        m = F.min(col)
        frames.append(df.agg(*_row("positive", subject, as_text(m), m > 0)))
    return _union(frames)


def check_required_values(df: DataFrame, col: str, values: Sequence[str] = REQUIRED_UNDERLYINGS) -> DataFrame:
    """Per required value: number of rows carrying it; passes when above zero."""
    spark = df.sparkSession
    required = spark.createDataFrame([(v,) for v in values], f"{col} string")
    counts = df.where(F.col(col).isin(list(values))).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return required.join(counts, col, "left").select(
        F.lit("required").alias("check"),
        F.col(col).alias("subject"),
        n.cast("string").alias("observed"),
        (n > 0).alias("passed"),
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str] = EXPOSURE_LABELS, subject: str | None = None) -> DataFrame:
    """One row: number of rows whose value is null or outside `values`; passes when zero."""
    bad = F.count_if(F.col(col).isNull() | ~F.col(col).isin(list(values)))
    return df.agg(*_row("accepted", subject or col, bad, bad == 0))


def check_min_count(subject: str, df: DataFrame, count: Column, threshold: int) -> DataFrame:
    """One row: a count over `df` (e.g. distinct categories) against a minimum."""
    return df.agg(*_row("min_count", subject, count, count >= threshold))


def check_latest_in_range(
    clean_bars: DataFrame,
    underlyings: DataFrame,
    clean_fx: DataFrame,
    currency: str = BASE_CURRENCY,
    fx_label: str = FX_LABEL,
    fx_range: tuple[float, float] = FX_PLAUSIBLE_RANGE,
) -> DataFrame:
    """Latest continuous price per underlying within its plausible range, plus the latest FX rate.

    Underlyings without both bounds or without a continuous series are skipped. Catches unit
    errors such as a cent-quoted price that was not divided.
    """
    cont = clean_bars.where(F.col("kind") == CONTINUOUS_KIND)
    latest = cont.groupBy("underlying").agg(F.max_by("price_usd", "bar_date").alias("_v"))
    bounds = underlyings.where(F.col("plausible_low").isNotNull() & F.col("plausible_high").isNotNull())
    prices = latest.join(bounds, "underlying", "inner").select(
        F.lit("latest_in_range").alias("check"),
        F.col("underlying").alias("subject"),
        as_text("_v").alias("observed"),
        F.coalesce(F.col("_v").between(F.col("plausible_low"), F.col("plausible_high")), F.lit(False)).alias("passed"),
    )
    fx = clean_fx.where(F.col("currency") == currency).agg(F.max_by("rate", "date").alias("_v"))
    lo, hi = fx_range
    fx_row = fx.select(
        *_row("latest_in_range", fx_label, as_text("_v"), F.col("_v").between(F.lit(lo), F.lit(hi)))
    )
    return prices.unionByName(fx_row)


def check_sorted(df: DataFrame, subject: str, sort_columns: Sequence[str]) -> DataFrame:
    """Stored rows keep their declared sort order (e.g. ticker, date): the sort key never decreases.

    Works on the files as stored: rows are numbered by their position inside each Parquet file
    (`_metadata.row_index`), each file is checked on its own, and the boundary between consecutive
    files (by name) is checked on their first and last rows. observed = number of violations.
    """
    sort_key = F.struct(*[F.col(c) for c in sort_columns])
    rows = df.select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
        sort_key.alias("_k"),
    )
    w = Window.partitionBy("_file").orderBy("_pos")
    inside = rows.withColumn("_prev", F.lag("_k").over(w)).agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_k") < F.col("_prev"))).alias("_bad")
    )
    ends = rows.groupBy("_file").agg(F.min_by("_k", "_pos").alias("_first"), F.max_by("_k", "_pos").alias("_last"))
    wf = Window.orderBy("_file")
    across = ends.withColumn("_prev_last", F.lag("_last").over(wf)).agg(
        F.count_if(F.col("_prev_last").isNotNull() & (F.col("_first") < F.col("_prev_last"))).alias("_bad")
    )
    total = side_by_side([inside, across.withColumnRenamed("_bad", "_bad2")])
    n = F.coalesce(F.col("_bad"), F.lit(0)) + F.coalesce(F.col("_bad2"), F.lit(0))
    return total.select(*_row("sorted", subject, n, n == 0))


def check_report_keys(report: DataFrame, required: Mapping[str, Sequence[str]], commodities: Sequence[str] = REQUIRED_UNDERLYINGS) -> DataFrame:
    """The report document (one JSON text column `report_json`) has every required key.

    `required` maps a JSON path (`$` or `$.summary`) to the keys that object must hold. Also checks
    that each headline commodity has a price series under `$.charts.commodities`.
    """
    frames = []
    for path, keys in required.items():
        obj_keys = F.json_object_keys(F.get_json_object("report_json", path) if path != "$" else F.col("report_json"))
        for key in keys:
            present = F.coalesce(F.array_contains(obj_keys, key), F.lit(False))
            subject = f"{path}.{key}".replace("$.", "").replace("$", "").lstrip(".")
            frames.append(report.select(*_row("report_key", subject, F.when(present, "present").otherwise("missing"), present)))
    series = F.json_object_keys(F.get_json_object("report_json", "$.charts.commodities"))
    for c in commodities:
        present = F.coalesce(F.array_contains(series, c), F.lit(False))
        frames.append(report.select(*_row("report_commodity", c, F.when(present, "present").otherwise("missing"), present)))
    return _union(frames)
