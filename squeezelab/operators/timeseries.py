"""Keyed time-series operators: row-offset changes, rolling means, resampling and "latest" picks.

Series are long-form `(key..., date, value...)` frames. Windows partition by the series key, so
each series is one ordered run inside one task; series are short (one row per week or month), so
no partition holds more than a series' history however many series there are. Resampling and
"latest" picks are aggregations with map-side partial steps (`max_by` / `min` / `avg` plan as
hash aggregates), never collect-and-sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.functions import monday_of, month_start, safe_pct


def series_window(keys: Sequence[str], order: str = "date", descending: bool = False):
    """Window over one series: partitioned by its keys, ordered by date."""
    o = F.col(order).desc() if descending else F.col(order).asc()
    return Window.partitionBy(*keys).orderBy(o)


def pct_change(value: str, periods: int, keys: Sequence[str], order: str = "date") -> Column:
    """% change of `value` against the row `periods` rows earlier in its series (rows, not periods)."""
    return safe_pct(F.col(value), F.lag(value, periods).over(series_window(keys, order)))


def rolling_mean(value: str, rows: int, keys: Sequence[str], order: str = "date") -> Column:
    """Mean of `value` over this row and up to `rows - 1` rows before it (shorter at the start)."""
    return F.avg(value).over(series_window(keys, order).rowsBetween(-(rows - 1), 0))


def history_window(
    df: DataFrame, as_of: str, days: int | None = None, start: str | None = None, date: str = "date"
) -> DataFrame:
    """Rows whose `date` lies in the history window ending at `as_of` (a 'yyyy-MM-dd' day).

    The window starts `days` days before `as_of` (prices and rates: the trailing three years) or at
    the fixed day `start` (CPI: from a first month); both bounds are inclusive. A plain filter on
    the date column, so it reaches the Parquet scan when the column is stored.
    """
    if (days is None) == (start is None):
        raise ValueError("give exactly one of `days` or `start`")
    end = F.lit(as_of).cast("date")
    begin = F.date_sub(end, days) if days is not None else F.lit(start).cast("date")
    return df.where(F.col(date).between(begin, end))


def weekly_close(clean_bars: DataFrame) -> DataFrame:
    """One closing price per contract and week, labelled by the week's Monday.

    The week's price is that of its latest bar day. Columns: ticker, underlying, kind, date,
    price_usd.
    """
    return clean_bars.groupBy("ticker", "underlying", "kind", monday_of("bar_date").alias("date")).agg(
        F.max_by("price_usd", "bar_date").alias("price_usd")
    )


def monthly_last(df: DataFrame, values: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Values of each month's last row per series, nulls kept (a trailing null stays null).

    The month is the first day of the month containing the row's date. (key, date) must be unique.
    """
    return df.groupBy(*keys, month_start("date").alias("date")).agg(
        *[F.max_by(v, "date").alias(v) for v in values]
    )


def monthly_last_valid(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Last non-null `value` of each month per series; months without one vanish."""
    return monthly_last(df.where(F.col(value).isNotNull()), [value], keys)


def monthly_mean(df: DataFrame, value: str, keys: Sequence[str], name: str | None = None) -> DataFrame:
    """Mean of `value` per series and calendar month (labelled by its first day); partial months count."""
    return df.groupBy(*keys, month_start("date").alias("date")).agg(F.avg(value).alias(name or value))


def latest_non_null(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str = "date") -> DataFrame:
    """Per key, each value column's own latest non-null value (one output row may mix dates).

    `order` of the output is the key's latest date overall.
    """
    picks = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    return df.groupBy(*keys).agg(F.max(order).alias(order), *picks)


def latest_row(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "date") -> DataFrame:
    """Per key, the columns of its row with the latest `order`; (key, order) must be unique."""
    picks = [F.max_by(c, order).alias(c) for c in columns]
    return df.groupBy(*keys).agg(F.max(order).alias(order), *picks)


def newest_rows(df: DataFrame, keys: Sequence[str], n: int, order: str = "date") -> DataFrame:
    """The `n` rows with the latest dates of each series (all of them if fewer)."""
    rn = F.row_number().over(series_window(keys, order, descending=True))
    return df.withColumn("_rn", rn).where(F.col("_rn") <= n).drop("_rn")
