"""Incremental jobs over a folder of raw tables: restartable upserts of bars and CPI releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squeezelab.plans.inputs import RawInputs
from squeezelab.streaming import upsert
from squeezelab.workspace import run_dir


def upsert_price_bars(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge all raw bars, window by window of arrival, into a new clean bars table."""
    raw = RawInputs(spark, raw_dir)
    target = run_dir(spark, "upsert_price_bars")
    return upsert.upsert_price_bars(spark, raw.raw("price_bars"), raw.raw("instruments"), target)


def upsert_cpi_vintages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply all CPI releases, window by window of release time, to a new CPI table."""
    raw = RawInputs(spark, raw_dir)
    target = run_dir(spark, "upsert_cpi_vintages")
    return upsert.upsert_cpi_vintages(spark, raw.raw("cpi_releases"), raw.raw("cpi_series"), target)
