"""Table and report writers.

A written table is the lineage cut of a job: after writing, jobs read the table back instead of
carrying the whole plan forward, so a lost executor re-reads files rather than recomputing scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from squeezelab.workspace import run_dir


def write_table(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path`, sorted by `order_by` if given, and return its scan.

    A sort is a range shuffle: rows land in part files in key order and each file is sorted, so
    readers that follow file order see the declared order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet to a fresh folder under the shared work folder; returns its scan.

    The lineage cut for a frame that several Spark jobs read: they all read the compressed,
    columnar copy instead of running its plan again, and a lost executor re-reads files.
    """
    spark = df.sparkSession
    path = run_dir(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write one-row report frames as compact JSON lines, keeping null fields as explicit nulls."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Scan of a table just written, with the schema of the frame that produced it."""
    return spark.read.schema(like.schema).parquet(path)
