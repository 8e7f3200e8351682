"""Lasting tables: each run replaces a table as a whole, and readers never see a half-written one.

A table is a folder of versions. A new version is written completely as Parquet under `data-<n>`; then one small record
under `current/` switches to it. A run that stops before the record leaves the old version in force, and the
next run overwrites the unfinished folder. Versions never change once recorded, so whoever is still reading an old one reads
on undisturbed; removing old versions is left to the table's owner. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squeezelab.sources.sinks import write_table
from squeezelab.sources.tables import is_missing_path, read_table


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the version in force, 0 for a table that does not exist yet."""
    try:
        records = spark.read.schema("version long").json(f"{path}/current/*")
    except AnalysisException as err:
        if is_missing_path(err):
            return 0
        raise
    return records.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def _data(path: str, version: int) -> str:
    return f"{path}/data-{version:06d}"


def read_lasting(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Scan of the version in force, or None for a table that does not exist yet."""
    version = current_version(spark, path)
    return read_table(spark, _data(path, version), schema) if version else None


def replace_table(df: DataFrame, path: str, order_by: Sequence[str] | None = None, allow_empty: bool = True) -> DataFrame | None:
    """Write `df` as the table's new version, switch to it and return its scan.

    Without `allow_empty`, a frame without rows changes nothing and gives None: an empty delivery must not wipe out
    what earlier ones brought. The plan runs once; the emptiness test reads what was written.
    """
    spark = df.sparkSession
    version = current_version(spark, path) + 1
    written = write_table(df, _data(path, version), order_by)
    if not allow_empty and written.isEmpty():
        return None
    record = spark.range(1).select(F.lit(version).cast("long").alias("version"))
    record.coalesce(1).write.mode("overwrite").json(f"{path}/current/{version:06d}")
    return written
