"""Parquet scans of raw tables and marts, always with a declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from squeezelab.schemas import RAW_SCHEMAS
from squeezelab.workspace import table_path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan of one table. With a schema, columns bind by name and are never inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Scan of raw table `name` (`<raw_dir>/<name>.parquet`) with its declared schema."""
    return read_table(spark, table_path(raw_dir, name), RAW_SCHEMAS[name])


def is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Scan of a table that may be absent: None when the path does not exist.

    Only a missing path counts as absent; any other failure (bad schema, unreadable file) raises.
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


def read_optional_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """As `read_optional`, but an absent table reads as an empty frame of the declared schema."""
    df = read_optional(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)
