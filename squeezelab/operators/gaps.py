"""Missing periods inside series. Changes count rows, so a gap falsifies the year-over-year figures after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.functions import month_number
from squeezelab.operators.timeseries import series_window


def missing_weeks(series: DataFrame, key: str, source: str) -> DataFrame:
    """Runs of Mondays that a weekly series lacks between its first and last."""
    following = F.lead("date").over(series_window([key]))
    n = F.datediff(following, "date") / 7 - 1
    return _runs(series, key, source, n, F.date_add("date", 7), F.date_sub(following, 7))


def missing_months(series: DataFrame, key: str, source: str) -> DataFrame:
    """Runs of months that a monthly series lacks between its first and last."""
    following = F.lead("date").over(series_window([key]))
    n = month_number(following) - month_number("date") - 1
    return _runs(series, key, source, n, F.add_months("date", 1), F.add_months(following, -1))


def _runs(series: DataFrame, key: str, source: str, n: Column, first: Column, last: Column) -> DataFrame:
    runs = series.select(
        F.lit(source).alias("source"),
        F.col(key).alias("series"),
        first.alias("first_missing"),
        last.alias("last_missing"),
        n.cast("long").alias("n_missing"),
    )
    return runs.where(F.col("n_missing") > 0)


def series_gaps(weekly: DataFrame, cpi: DataFrame, fx: DataFrame) -> DataFrame:
    """Longest runs of missing periods of every price, CPI and exchange-rate series; a null value is not missing.

    Columns: source, series, first_missing, last_missing, n_missing.
    """
    return reduce(
        DataFrame.unionByName,
        (missing_weeks(weekly, "ticker", "price"), missing_months(cpi, "idbank", "cpi"), missing_months(fx, "currency", "fx")),
    )
