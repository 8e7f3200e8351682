"""Runnable jobs on shocks, forecasts, gaps and history: each takes a session and the folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab import defaults
from squeezelab.operators import basket, forecast, futures, gaps, ingest, insights, marts, shocks, vintages
from squeezelab.operators import product_history as history
from squeezelab.plans.inputs import RawInputs
from squeezelab.sources.lasting import replace_table
from squeezelab.workspace import run_dir


def roll_adjusted_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily price index per underlying, chained across its futures contracts."""
    raw = RawInputs(spark, raw_dir)
    dated = raw.raw("instruments").where((F.col("kind") == "future") & F.col("contract_month").isNotNull())
    return futures.roll_adjusted_index(ingest.clean_price_bars(raw.raw("price_bars"), dated), dated)


def shock_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every commodity price shock and the share of it that shelf prices did not pass on."""
    return shocks.shock_episodes(insights.pass_through_points(RawInputs(spark, raw_dir).pressure()))


def category_vulnerability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CPI categories ranked by the cost increases that their shelf prices failed to follow."""
    return shocks.category_vulnerability(insights.pass_through_points(RawInputs(spark, raw_dir).pressure()))


def pass_through_forecast(spark: SparkSession, raw_dir: str, horizon: int = defaults.FORECAST_MONTHS) -> DataFrame:
    """Shelf-price inflation `horizon` months ahead, from today's commodity prices."""
    return forecast.pass_through_forecast(RawInputs(spark, raw_dir).pressure(), horizon)


def forecast_backtest(spark: SparkSession, raw_dir: str, horizon: int = defaults.FORECAST_MONTHS) -> DataFrame:
    """How well those forecasts would have done in the past."""
    return forecast.forecast_backtest(RawInputs(spark, raw_dir).pressure(), horizon)


def squeeze_backtest(spark: SparkSession, raw_dir: str, vintages_utc: Sequence[str] = defaults.BACKTEST_VINTAGES) -> DataFrame:
    """The latest squeeze scores as they stood at past instants, next to today's figures for the same months."""
    raw = RawInputs(spark, raw_dir)
    tables = [raw.raw(name) for name in ("price_bars", "instruments", "cpi_releases", "cpi_series", "category_links")]
    return vintages.squeeze_backtest(*tables, raw.fx(), raw.pressure(), vintages_utc)


def basket_cost_pressure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw-material cost change per country and CPI category, weighted by the consumer basket."""
    raw = RawInputs(spark, raw_dir)
    months = marts.commodity_months(raw.continuous_facts())
    return basket.basket_cost_pressure(months, raw.raw("category_links"), raw.raw("basket_weights"))


def brand_cost_exposure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per brand, how many products hang on commodities and how much dearer these have become."""
    raw = RawInputs(spark, raw_dir)
    return basket.brand_cost_exposure(raw.dim_product(), insights.latest_commodity_yoy(raw.continuous_facts()))


def series_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weeks and months missing inside the price, CPI and exchange-rate series."""
    raw = RawInputs(spark, raw_dir)
    return gaps.series_gaps(raw.weekly(), raw.clean_cpi(), raw.fx())


def product_history(spark: SparkSession, raw_dir: str, tables_dir: str | None = None) -> DataFrame:
    """The product history table: every product's past values, with the time they held."""
    periods = history.product_history(RawInputs(spark, raw_dir).raw("product_docs"))
    return replace_table(periods, f"{tables_dir or run_dir(spark, 'product_history')}/product_history")
