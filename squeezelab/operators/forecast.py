"""Forecasts of shelf-price inflation from the commodity prices of some months before.

Months are matched by the calendar: a window over month numbers reaches exactly `horizon` months back or ahead, so a
missing month loses its own pairs only. All steps share the key (idbank, commodity) and need one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from squeezelab.defaults import FORECAST_MONTHS, FORECAST_PAIRS
from squeezelab.functions import month_number

KEYS = ("idbank", "commodity")
COST, SHELF = "commodity_yoy_pct", "yoy_inflation_pct"


def _months() -> WindowSpec:
    return Window.partitionBy(*KEYS).orderBy("_month")


def _value_at(column: str, offset: int) -> Column:
    """The column's value exactly `offset` calendar months later."""
    return F.max(column).over(_months().rangeBetween(offset, offset))


def _line(cost: Column, shelf: Column) -> dict[str, Column]:
    """Least-squares line of `shelf` by `cost` over the pairs in which both are there, as aggregates."""
    paired = F.when(shelf.isNotNull(), cost)
    return {
        "n_pairs": F.count(paired),
        "_least": F.min(paired),
        "_most": F.max(paired),
        "slope": F.regr_slope(shelf, cost),
        "intercept": F.regr_intercept(shelf, cost),
    }


def _fits(min_pairs: int) -> Column:
    return (F.col("n_pairs") >= min_pairs) & (F.col("_least") != F.col("_most"))


def pass_through_forecast(pressure: DataFrame, horizon: int = FORECAST_MONTHS, min_pairs: int = FORECAST_PAIRS) -> DataFrame:
    """CPI change `horizon` months after the latest commodity change, per series and linked commodity.

    The line goes through all pairs of a month's commodity change and the CPI change `horizon` months later. Series with fewer
    than `min_pairs` pairs, or equal commodity changes in all, have no forecast.
    """
    months = pressure.select(*KEYS, "date", COST, SHELF, month_number("date").alias("_month"))
    later = months.withColumn("_later", _value_at(SHELF, horizon))
    line = {name: column.alias(name) for name, column in _line(F.col(COST), F.col("_later")).items()}
    known = F.when(F.col(COST).isNotNull(), F.col("date"))
    fitted = later.groupBy(*KEYS).agg(*line.values(), F.max(known).alias("base_date"), F.max_by(COST, known).alias("_base"))
    return fitted.where(_fits(min_pairs)).select(
        *KEYS,
        "n_pairs",
        "slope",
        "intercept",
        "base_date",
        F.add_months("base_date", horizon).alias("forecast_date"),
        (F.col("intercept") + F.col("slope") * F.col("_base")).alias("forecast_yoy_pct"),
    )


def forecast_backtest(pressure: DataFrame, horizon: int = FORECAST_MONTHS, min_pairs: int = FORECAST_PAIRS) -> DataFrame:
    """How far `pass_through_forecast` would have been off in each past month, next to the guess that nothing changes.

    The line of a month is a running aggregate over the pairs whose later month is not after it, so no forecast
    knows its future. Returns the number of forecasts and both mean absolute errors per (idbank, commodity).
    """
    months = pressure.select(*KEYS, "date", COST, SHELF, month_number("date").alias("_month"))
    paired = months.withColumn("_before", _value_at(COST, -horizon)).withColumn("_actual", _value_at(SHELF, horizon))
    so_far = _months().rangeBetween(Window.unboundedPreceding, 0)
    line = {name: column.over(so_far) for name, column in _line(F.col("_before"), F.col(SHELF)).items()}
    counted = paired.withColumns(line).where(
        _fits(min_pairs) & F.col(COST).isNotNull() & F.col(SHELF).isNotNull() & F.col("_actual").isNotNull()
    )
    forecast = F.col("intercept") + F.col("slope") * F.col(COST)
    return counted.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(F.abs(forecast - F.col("_actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col(SHELF) - F.col("_actual"))).alias("unchanged_error"),
    )
