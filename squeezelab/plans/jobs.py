"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Jobs that own a table (the ingests, quarantines and builders) write it into a fresh run folder
under the shared work folder (`spark.checkpoint.dir`) and return its scan, which also cuts the
lineage. The ingests and the product dimension also take the folder of lasting tables (`tables_dir`): there, a
delivery without rows leaves the table of earlier runs in force. Read-only report jobs return their lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab import defaults
from squeezelab.operators import ingest, insights, marts, timeseries
from squeezelab.plans.inputs import RawInputs
from squeezelab.schemas import DIM_PRODUCT, PRODUCT_DOCS
from squeezelab.sources.landed import read_cpi_sdmx_xml, read_fx_csv, read_products_json
from squeezelab.sources.lasting import read_lasting, replace_table
from squeezelab.sources.sinks import write_table
from squeezelab.sources.tables import read_optional, read_raw
from squeezelab.workspace import run_dir, table_path


def _write_clean(spark: SparkSession, job: str, name: str, df: DataFrame, tables_dir: str | None) -> DataFrame:
    """Replace the clean table only if the batch has rows, then return the table in force."""
    path = f"{tables_dir or run_dir(spark, job)}/{name}"
    written = replace_table(df, path, allow_empty=False)
    return written if written is not None else read_lasting(spark, path, df.schema) or spark.createDataFrame([], df.schema)


def _write(spark: SparkSession, job: str, name: str, df: DataFrame, order_by=None) -> DataFrame:
    return write_table(df, table_path(run_dir(spark, job), name), order_by)


# ------------------------------------------------------------------ ingest and quarantine


def ingest_price_bars(spark: SparkSession, raw_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Clean bars: one USD price per contract and bar day, latest correction winning."""
    return _write_clean(spark, "ingest_price_bars", "clean_price_bars", RawInputs(spark, raw_dir).clean_bars(), tables_dir)


def quarantine_price_bars(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw bars rejected by the bar ingest, with the reason."""
    raw = RawInputs(spark, raw_dir)
    rejects = ingest.price_bar_rejects(raw.raw("price_bars"), raw.raw("instruments"))
    return _write(spark, "quarantine_price_bars", "price_bar_quarantine", rejects)


def ingest_fx_rates(spark: SparkSession, raw_dir: str, tables_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Clean FX: one rate per currency and day. A strict run fails on an impossible date and changes nothing."""
    return _write_clean(spark, "ingest_fx_rates", "clean_fx_rates", ingest.clean_fx_rates(read_raw(spark, raw_dir, "fx_rates"), strict), tables_dir)


def ingest_fx_csv(spark: SparkSession, landing_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Clean FX from the central bank's CSV downloads in `landing_dir`."""
    return _write_clean(spark, "ingest_fx_csv", "clean_fx_rates", ingest.clean_fx_rates(read_fx_csv(spark, landing_dir)), tables_dir)


def ingest_cpi_xml(spark: SparkSession, landing_dir: str, series: DataFrame, tables_dir: str | None = None) -> DataFrame:
    """Clean CPI from the statistics office's XML messages in `landing_dir` and the catalogue of `series`."""
    current = ingest.clean_cpi_observations(read_cpi_sdmx_xml(spark, landing_dir), series)
    return _write_clean(spark, "ingest_cpi_xml", "clean_cpi_observations", current, tables_dir)


def ingest_products_json(spark: SparkSession, landing_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Clean catalogue from the search pages in `landing_dir`."""
    products = ingest.clean_products(read_products_json(spark, landing_dir))
    return _write_clean(spark, "ingest_products_json", "clean_products", products, tables_dir)


def quarantine_fx_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed FX rows dropped by the FX ingest, with the reason."""
    rejects = ingest.fx_rejects(RawInputs(spark, raw_dir).raw("fx_rates"))
    return _write(spark, "quarantine_fx_observations", "fx_quarantine", rejects)


def ingest_cpi_observations(spark: SparkSession, raw_dir: str, tables_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Clean CPI: one current index value per listed series and month. A strict run fails on malformed text and changes nothing."""
    releases, series = (read_raw(spark, raw_dir, name) for name in ("cpi_releases", "cpi_series"))
    return _write_clean(spark, "ingest_cpi_observations", "clean_cpi_observations", ingest.clean_cpi_observations(releases, series, strict), tables_dir)


def quarantine_cpi_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CPI observations dropped by the CPI ingest, with the reason."""
    raw = RawInputs(spark, raw_dir)
    rejects = ingest.cpi_rejects(raw.raw("cpi_releases"), raw.raw("cpi_series"))
    return _write(spark, "quarantine_cpi_observations", "cpi_quarantine", rejects)


def ingest_products(spark: SparkSession, raw_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Clean catalogue: one product row per barcode."""
    return _write_clean(spark, "ingest_products", "clean_products", RawInputs(spark, raw_dir).clean_products(), tables_dir)


# ------------------------------------------------------------------ resampling and latest values


def weekly_close(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One closing price per contract and week (Monday label)."""
    return RawInputs(spark, raw_dir).weekly()


def history_window(spark: SparkSession, raw_dir: str, as_of: str = defaults.DEFAULT_AS_OF, days: int = defaults.HISTORY_DAYS) -> DataFrame:
    """Clean bars of the trailing `days` days up to `as_of`, both bounds inclusive.

    Bar times begin with the day as text, so the bounds reach the scan of the raw bars as text too.
    """
    end = dt.date.fromisoformat(as_of)
    first, after = (str(end + dt.timedelta(days=n)) for n in (-days, 1))
    bars = read_raw(spark, raw_dir, "price_bars").where((F.col("bar_time") >= first) & (F.col("bar_time") < after))
    clean = ingest.clean_price_bars(bars, read_raw(spark, raw_dir, "instruments"))
    return timeseries.history_window(clean, as_of, days=days, date="bar_date")


def monthly_last_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly facts reduced to months: values of each month's last week, nulls kept."""
    facts = RawInputs(spark, raw_dir).facts()
    return timeseries.monthly_last(facts, ["price_usd", "yoy_change_pct"], ["ticker"]).select(
        "ticker", "date", "price_usd", "yoy_change_pct"
    )


def monthly_last_valid_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly facts reduced to months using the last non-null price."""
    facts = RawInputs(spark, raw_dir).facts()
    return timeseries.monthly_last_valid(facts, "price_usd", ["ticker"]).select("ticker", "date", "price_usd")


def latest_values_per_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per contract, each fact column's latest non-null value."""
    return insights.latest_fact_values(RawInputs(spark, raw_dir).facts())


def latest_commodity_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per contract, its latest available YoY change."""
    return insights.latest_commodity_yoy(RawInputs(spark, raw_dir).facts()).drop("kind")


def latest_inflation_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per CPI series, its latest available YoY change."""
    return insights.latest_inflation_yoy(RawInputs(spark, raw_dir).inflation())


def latest_squeeze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per series and linked commodity, the latest score and its inputs."""
    return insights.latest_squeeze(RawInputs(spark, raw_dir).pressure())


# ------------------------------------------------------------------ facts and marts


def build_fact_commodities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """fact_commodities, written sorted by ticker, date."""
    facts = RawInputs(spark, raw_dir).facts().select(*marts.FACT_COMMODITY_COLUMNS)
    return _write(spark, "build_fact_commodities", "fact_commodities", facts, ["ticker", "date"])


def build_fact_inflation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """fact_inflation, written sorted by idbank, date."""
    return _write(spark, "build_fact_inflation", "fact_inflation", RawInputs(spark, raw_dir).inflation(), ["idbank", "date"])


def build_fact_fx(spark: SparkSession, raw_dir: str) -> DataFrame:
    """fact_fx, written sorted by currency, date."""
    return _write(spark, "build_fact_fx", "fact_fx", RawInputs(spark, raw_dir).fx(), ["currency", "date"])


def build_category_pressure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """mart_category_pressure, written sorted by date, category, series and commodity."""
    pressure = RawInputs(spark, raw_dir).pressure()
    return _write(spark, "build_category_pressure", "mart_category_pressure", pressure, ["date", "inflation_category", "idbank", "commodity"])


def build_momentum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """mart_momentum, written sorted by ticker, date."""
    return _write(spark, "build_momentum", "mart_momentum", RawInputs(spark, raw_dir).momentum(), ["ticker", "date"])


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """dim_date, written sorted by date."""
    return _write(spark, "build_dim_date", "dim_date", RawInputs(spark, raw_dir).dim_date(), ["date"])


def build_dim_product(spark: SparkSession, raw_dir: str, tables_dir: str | None = None) -> DataFrame:
    """dim_product with each product's primary commodity exposure; without a catalogue, the table as it was."""
    path = f"{tables_dir or run_dir(spark, 'build_dim_product')}/dim_product"
    docs = read_optional(spark, table_path(raw_dir, "product_docs"), PRODUCT_DOCS)
    if docs is None:
        return read_lasting(spark, path, DIM_PRODUCT) or spark.createDataFrame([], DIM_PRODUCT)
    return replace_table(marts.dim_product(ingest.clean_products(docs)), path)


# ------------------------------------------------------------------ pressure views


def squeeze_matrix_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category × commodity mean score over all history."""
    return insights.squeeze_matrix_mean(RawInputs(spark, raw_dir).pressure())


def squeeze_matrix_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category × commodity mean of the latest scores."""
    return insights.squeeze_matrix_latest(insights.latest_squeeze(RawInputs(spark, raw_dir).pressure()))


def yoy_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly YoY binned by underlying and month."""
    return insights.yoy_heatmap(RawInputs(spark, raw_dir).facts())


def list_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct CPI categories of the pressure mart."""
    return insights.list_categories(RawInputs(spark, raw_dir).pressure())


def category_drilldown(spark: SparkSession, raw_dir: str, category: str = defaults.DEFAULT_DRILLDOWN_CATEGORY) -> DataFrame:
    """One category's pressure rows."""
    return insights.category_drilldown(RawInputs(spark, raw_dir).of_category(category).pressure(), category)


def pass_through_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pressure rows with both YoY values, labelled by regime."""
    return insights.pass_through_points(RawInputs(spark, raw_dir).pressure())


def commodity_cpi_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation of commodity YoY and CPI YoY per series and commodity."""
    return insights.commodity_cpi_correlation(RawInputs(spark, raw_dir).pressure())


def pass_through_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per series and linked commodity, the lag at which commodity YoY best tracks CPI YoY."""
    return insights.pass_through_lag(RawInputs(spark, raw_dir).pressure())


def fx_adjusted_pressure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Squeeze score with the commodity YoY measured in each CPI series' own currency."""
    raw = RawInputs(spark, raw_dir)
    return insights.fx_adjusted_pressure(raw.pressure(), raw.raw("cpi_series"), raw.fx())


def country_top_pressure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per country, the pair with the highest latest score."""
    raw = RawInputs(spark, raw_dir)
    return insights.country_top_pressure(insights.latest_squeeze(raw.pressure()), raw.raw("cpi_series"))


def top_pressure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The pair with the highest latest score."""
    return insights.top_pressure(insights.latest_squeeze(RawInputs(spark, raw_dir).pressure()))


def top_relief(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The pair with the lowest negative latest score, if any."""
    return insights.top_relief(insights.latest_squeeze(RawInputs(spark, raw_dir).pressure()))


def yoy_trend_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CPI YoY points without nulls."""
    return insights.yoy_trend_series(RawInputs(spark, raw_dir).inflation())


# ------------------------------------------------------------------ commodity views


def commodity_regime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Underlyings with the highest and lowest latest YoY of their continuous series."""
    return insights.commodity_regime(insights.latest_commodity_yoy(RawInputs(spark, raw_dir).continuous_facts()))


def momentum_leaders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts with the highest and lowest latest 12-week change."""
    return insights.momentum_leaders(RawInputs(spark, raw_dir).momentum())


def momentum_panel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per contract, recent price arrays and latest momentum."""
    return insights.momentum_panel(RawInputs(spark, raw_dir).momentum())


def price_series_arrays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly continuous price series as parallel arrays per underlying."""
    facts = RawInputs(spark, raw_dir).continuous_facts()
    monthly = timeseries.monthly_last_valid(facts, "price_usd", ["ticker", "underlying", "kind"])
    return insights.price_series_arrays(monthly)


def rebased_price_index(spark: SparkSession, raw_dir: str, base_month: str | None = None) -> DataFrame:
    """Monthly continuous price series per underlying rebased to 100, comparable across units."""
    facts = RawInputs(spark, raw_dir).continuous_facts()
    monthly = timeseries.monthly_last_valid(facts, "price_usd", ["ticker", "underlying", "kind"])
    return insights.rebased_price_index(monthly, base_month=base_month)


def fx_context(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per currency, latest monthly rate and its 3-month change."""
    return insights.fx_context(RawInputs(spark, raw_dir).fx())


def headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest EUR/USD rate and cocoa, coffee and wheat prices."""
    raw = RawInputs(spark, raw_dir)
    return insights.headline_kpis(raw.fx(), raw.continuous_facts())


def kpi_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Level, YoY and direction cards."""
    raw = RawInputs(spark, raw_dir)
    headline = raw.of_category(defaults.HEADLINE_CPI_CATEGORY).inflation()
    return insights.kpi_cards(raw.fx(), headline, raw.continuous_facts())


def source_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How current each source is."""
    raw = RawInputs(spark, raw_dir)
    return insights.source_coverage(raw.facts(), raw.inflation(), raw.fx())


def series_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw series, its latest observation and row count."""
    raw = RawInputs(spark, raw_dir)
    return insights.series_freshness(raw.clean_bars(), raw.clean_cpi(), raw.clean_fx())


# ------------------------------------------------------------------ products and risk


def exposure_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products per commodity exposure."""
    return insights.exposure_counts(RawInputs(spark, raw_dir).dim_product())


def sample_brands(spark: SparkSession, raw_dir: str, n: int = defaults.SAMPLE_BRANDS) -> DataFrame:
    """First `n` distinct brands per exposure in product-id order."""
    return insights.sample_brands(RawInputs(spark, raw_dir).dim_product(), n)


def risk_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per exposure: product count, sample brands, latest YoY and risk band."""
    raw = RawInputs(spark, raw_dir)
    return insights.risk_table(raw.dim_product(), insights.latest_commodity_yoy(raw.continuous_facts()))


def exposed_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Risk rows without the Other group."""
    return insights.exposed_products(risk_table(spark, raw_dir))


def top_products(spark: SparkSession, raw_dir: str, country_tag: str = defaults.DEFAULT_COUNTRY_TAG, n: int = defaults.DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """The `n` most popular products sold in a country."""
    products = RawInputs(spark, raw_dir).clean_products(keep=("countries_tags",))
    return insights.top_products(products, country_tag, n)
