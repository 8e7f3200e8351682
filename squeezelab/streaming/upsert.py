"""Restartable batch-by-batch upserts: raw rows are consumed in arrival order and merged by key.

The job cuts the raw table into consecutive windows of its arrival column (`received_at` for
bars, `released_at` for CPI releases). Windows are `[k * every, (k + 1) * every)` in microseconds
since the Unix epoch, so their bounds never depend on a time zone. The raw rows are scanned and
parsed once per run, however many windows they span.

The target table is stored as month parts (month of the row's date, which is part of its key).
A staging step parses and validates the pending raw rows once and writes them, narrow, as a table
partitioned by arrival window under `_staging/` in the table folder (underscore folders are
invisible to readers of the table); a small job then lists the (window, month) pairs it holds.
Window after window, the job reads just that window's staging partition (partition pruning, so no
raw rescan), merges it with the current rows of the months it touches (latest version per key
wins) and writes them as a new version folder `v-<n>/month_key=<yyyy-MM>`. Only then does it write
a commit record (the latest arrival it merged and the months written). The current table is, for every month, its
folder from the last commit that wrote it.

The next run reads the commit records and goes on with the rows that arrived at or after the latest
arrival merged so far, so rows that the feed adds to a window already begun are picked up, also those of
that very instant. A stop before the commit record just recomputes that window into the same
version folder, so no window is lost or applied twice, and the merge itself is idempotent (a row
applied twice gives the same winner). A restart stages the rows after the last committed window
afresh, so an interrupted run's staging folder is never read again; staging folders are left for
the table's owner to remove, like superseded month folders.

Each window costs its own staged rows plus the rows of the months it touches, not the whole table:
new bars land in the latest months, and late bars or revisions add only the few older months they
belong to. Windows without any valid row write nothing. Superseded month folders stay on disk;
removing them is left to the table's owner.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squeezelab.operators.ingest import bar_fields, cpi_observation_fields

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("merged_until", T.TimestampType(), False),
        T.StructField("months", T.ArrayType(T.StringType()), True),
    ]
)
PART = "month_key"
WINDOW = "arrival_window"


def _version_path(table_dir: str, seq: int) -> str:
    return f"{table_dir}/v-{seq:06d}"


def _month_path(table_dir: str, seq: int, month: str) -> str:
    return f"{_version_path(table_dir, seq)}/{PART}={month}"


def _commit_path(table_dir: str, seq: int) -> str:
    return f"{table_dir}/_commits/commit-{seq:06d}"


def commit_log(spark: SparkSession, table_dir: str) -> list:
    """All commit records of the table, oldest first (one small row per committed window).

    Each record carries `seq`, `merged_until` (the latest arrival it merged), `merged_until_us` (the same
    in epoch microseconds) and `months` (the months the window wrote).
    """
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{table_dir}/_commits/commit-*")
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return []
        raise
    rows = commits.select("*", F.unix_micros("merged_until").alias("merged_until_us")).collect()
    return sorted(rows, key=lambda r: r["seq"])


def last_commit(spark: SparkSession, table_dir: str) -> tuple[int, dt.datetime] | None:
    """(window number, latest arrival merged) of the last committed window, or None for a new table."""
    log = commit_log(spark, table_dir)
    return (int(log[-1]["seq"]), log[-1]["merged_until"]) if log else None


def _manifest(log) -> dict[str, int]:
    """Month -> number of the last committed window that wrote it."""
    current: dict[str, int] = {}
    for record in log:
        for month in record["months"] or []:
            current[month] = int(record["seq"])
    return current


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table as of its last commit: each month's folder from the last window that wrote it."""
    manifest = _manifest(commit_log(spark, table_dir))
    if not manifest:
        return spark.createDataFrame([], schema)
    paths = [_month_path(table_dir, seq, month) for month, seq in sorted(manifest.items())]
    return spark.read.schema(schema).parquet(*paths)


def _micros(every: dt.timedelta) -> int:
    step = every // dt.timedelta(microseconds=1)
    if step <= 0:
        raise ValueError("the window length must be positive")
    return step


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _window_number(arrival: str, step: int) -> Column:
    """Number k of the window [k * step, (k + 1) * step) holding the arrival time (floor division)."""
    us = F.unix_micros(F.col(arrival))
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def _write_commit(spark: SparkSession, table_dir: str, seq: int, until_us: int, months: Sequence[str]) -> None:
    record = spark.range(1).select(
        F.lit(seq).cast("long").alias("seq"),
        _instant(until_us).alias("merged_until"),
        F.array(*[F.lit(m) for m in months]).cast("array<string>").alias("months"),
    )
    record.write.mode("overwrite").json(_commit_path(table_dir, seq))


def upsert_in_windows(
    spark: SparkSession,
    source: DataFrame,
    arrival: str,
    prepare: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    version: Sequence[str],
    date_column: str,
    table_dir: str,
    every: dt.timedelta,
) -> DataFrame:
    """Merge `source` into the table at `table_dir` window by window of `arrival`; return the table.

    `prepare` turns raw rows into valid rows holding `keys` (which include `date_column`), the
    `version` columns (compared in order, largest wins; they include `arrival`) and payload
    columns. Calling again merges what has arrived since, or what an interrupted run left.
    """
    step = _micros(every)
    log = commit_log(spark, table_dir)
    manifest = _manifest(log)
    seq = int(log[-1]["seq"]) if log else 0
    schema = prepare(source.limit(0)).schema
    if arrival not in schema.names:
        raise ValueError(f"prepared rows must keep the arrival column {arrival!r}")
    payload = [c for c in schema.names if c not in keys and c not in version]
    month = F.date_format(F.col(date_column), "yyyy-MM")

    pending = source.where(F.col(arrival).isNotNull())
    if log:
        pending = pending.where(F.col(arrival) >= _instant(int(log[-1]["merged_until_us"])))
    staging = f"{table_dir}/_staging/run-{uuid.uuid4().hex}"
    prepare(pending).withColumn(WINDOW, _window_number(arrival, step)).withColumn(PART, month).write.partitionBy(
        WINDOW
    ).parquet(staging)
    staged = spark.read.schema(
        T.StructType([*schema.fields, T.StructField(PART, T.StringType()), T.StructField(WINDOW, T.LongType())])
    ).parquet(staging)
    plan: dict[int, list[str]] = {}
    until: dict[int, int] = {}
    for r in staged.groupBy(WINDOW, PART).agg(F.max(F.unix_micros(arrival)).alias("last")).collect():
        plan.setdefault(int(r[WINDOW]), []).append(r[PART])
        until[int(r[WINDOW])] = max(until.get(int(r[WINDOW]), r["last"]), r["last"])

    for k in sorted(plan):
        touched = sorted(plan[k])
        rows = staged.where(F.col(WINDOW) == F.lit(k)).select(*schema.names)
        old = [_month_path(table_dir, manifest[m], m) for m in touched if m in manifest]
        if old:
            rows = rows.unionByName(spark.read.schema(schema).parquet(*old))
        merged = rows.groupBy(*keys).agg(F.max(F.struct(*version, *payload)).alias("_v"))
        out = merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*version, *payload]])
        out.select(*schema.names).withColumn(PART, month).write.partitionBy(PART).mode("overwrite").parquet(
            _version_path(table_dir, seq + 1)
        )
        _write_commit(spark, table_dir, seq + 1, until[k], touched)
        seq += 1
        manifest.update({m: seq for m in touched})
    return read_current(spark, table_dir, schema)


# ------------------------------------------------------------------ price bars


def _bar_rows(instruments: DataFrame) -> Callable[[DataFrame], DataFrame]:
    known = instruments.select("ticker", "underlying", "kind", "price_divisor")

    def prepare(bars: DataFrame) -> DataFrame:
        valid = bar_fields(bars).where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
        return valid.join(known, "ticker", "inner").select(
            "ticker",
            "bar_date",
            "received_at",
            "close",
            "underlying",
            "kind",
            F.try_divide(F.col("close"), F.col("price_divisor").cast("double")).alias("price_usd"),
        )

    return prepare


def upsert_price_bars(
    spark: SparkSession,
    bars: DataFrame,
    instruments: DataFrame,
    table_dir: str,
    every: dt.timedelta = dt.timedelta(days=91),
) -> DataFrame:
    """Merge raw bars into the clean bars table window by window of received_at.

    A later-received valid bar replaces the stored one of its (ticker, bar_date); equal arrival
    times take the largest close. Once every window is merged the table equals the batch ingest.
    Columns: ticker, underlying, kind, bar_date, price_usd.
    """
    table = upsert_in_windows(
        spark, bars, "received_at", _bar_rows(instruments), ["ticker", "bar_date"], ["received_at", "close"],
        "bar_date", table_dir, every,
    )
    return table.select("ticker", "underlying", "kind", "bar_date", "price_usd")


# ------------------------------------------------------------------ CPI vintages


def _cpi_rows(series: DataFrame) -> Callable[[DataFrame], DataFrame]:
    listed = series.select("idbank", "category")

    def prepare(releases: DataFrame) -> DataFrame:
        obs = cpi_observation_fields(releases).where(F.col("date").isNotNull() & F.col("value_ok"))
        return obs.join(listed, "idbank", "inner").select(
            "idbank", "date", "released_at", F.col("value").alias("cpi_index"), "category"
        )

    return prepare


def upsert_cpi_vintages(
    spark: SparkSession,
    releases: DataFrame,
    series: DataFrame,
    table_dir: str,
    every: dt.timedelta = dt.timedelta(days=366),
) -> DataFrame:
    """Apply CPI releases window by window of released_at, keeping the current value per series and month.

    Columns: idbank, category, date, cpi_index.
    """
    table = upsert_in_windows(
        spark, releases, "released_at", _cpi_rows(series), ["idbank", "date"], ["released_at", "cpi_index"],
        "date", table_dir, every,
    )
    return table.select("idbank", "category", "date", "cpi_index")
