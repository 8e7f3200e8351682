"""Data-quality and report jobs: each takes a session and the folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.defaults import BASE_CURRENCY, MONTHS_PER_YEAR
from squeezelab.operators import marts, quality
from squeezelab.plans.inputs import RawInputs
from squeezelab.plans.refresh import SORT_ORDER, refresh_tables
from squeezelab.plans.refresh import refresh_marts as refresh_all
from squeezelab.plans.report import REQUIRED_REPORT_KEYS, report_json, report_payload
from squeezelab.plans.report import report_summary as summary_of
from squeezelab.schemas import CLEAN_TABLES, MART_TABLES
from squeezelab.sources.sinks import write_report
from squeezelab.workspace import run_dir, table_path


def _tables(spark: SparkSession, raw_dir: str, job: str, marts_dir: str | None) -> dict[str, DataFrame]:
    """The tables stored under `marts_dir`, or those of a refresh made for the check."""
    if marts_dir is None:
        return refresh_tables(spark, raw_dir, run_dir(spark, job))
    return {name: spark.read.parquet(table_path(marts_dir, name)) for name in MART_TABLES}


def check_table_shapes(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Each table stored under `marts_dir` (else: of a full refresh), and each clean input, has rows and its declared columns."""
    raw = RawInputs(spark, raw_dir)
    written = _tables(spark, raw_dir, "check_table_shapes", marts_dir)
    tables = {name: (df, MART_TABLES[name].names) for name, df in written.items()}
    clean = {
        "clean_price_bars": raw.clean_bars(),
        "clean_fx_rates": raw.clean_fx(),
        "clean_cpi_observations": raw.clean_cpi(),
        "clean_products": raw.clean_products(),
    }
    tables.update({name: (df, CLEAN_TABLES[name].names) for name, df in clean.items()})
    return quality.check_shape(tables)


def check_strict_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Malformed dates and index values, at which the strict ingests would stop."""
    raw = RawInputs(spark, raw_dir)
    return quality.check_strict(raw.raw("fx_rates"), raw.raw("cpi_releases"), raw.raw("cpi_series"))


def check_positive_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Minimum rate, price and index of the clean inputs are above zero."""
    raw = RawInputs(spark, raw_dir)
    return quality.check_positive(
        {
            "fx.rate": (raw.clean_fx(), "rate"),
            "price.price_usd": (raw.clean_bars(), "price_usd"),
            "cpi.cpi_index": (raw.clean_cpi(), "cpi_index"),
        }
    )


def check_required_underlyings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cocoa, Coffee, Sugar and Wheat all have clean price rows."""
    return quality.check_required_values(RawInputs(spark, raw_dir).clean_bars(), "underlying")


def check_exposure_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product exposure is one of the accepted labels."""
    dim = RawInputs(spark, raw_dir).dim_product()
    return quality.check_accepted_values(
        dim, "primary_commodity_exposure", subject="dim_product.primary_commodity_exposure"
    )


def check_min_history(spark: SparkSession, raw_dir: str, currency: str = BASE_CURRENCY) -> DataFrame:
    """At least 5 CPI categories, 24 base-currency FX months and 12 FX YoY values."""
    raw = RawInputs(spark, raw_dir)
    fx = raw.fx().where(F.col("currency") == currency)
    return (
        quality.check_min_count("cpi.categories", raw.inflation(), F.count_distinct("category"), 5)
        .unionByName(quality.check_min_count("fx.months", fx, F.count(F.lit(1)), 2 * MONTHS_PER_YEAR))
        .unionByName(quality.check_min_count("fx.yoy", fx, F.count("yoy_change_pct"), MONTHS_PER_YEAR))
    )


def check_latest_in_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest continuous prices and the latest EUR/USD rate lie in their plausible ranges."""
    raw = RawInputs(spark, raw_dir)
    return quality.check_latest_in_range(raw.continuous_bars(), raw.raw("underlyings"), raw.clean_fx())


def check_sorted_output(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Every sorted table under `marts_dir` (else: of a full refresh) is stored in its declared order."""
    written = _tables(spark, raw_dir, "check_sorted_output", marts_dir)
    frames = [
        quality.check_sorted(df, name, SORT_ORDER[name]) for name, df in written.items() if name in SORT_ORDER
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _report_inputs(spark: SparkSession, raw_dir: str):
    # the report reads the weekly facts in many sections and in the pressure mart's size check
    raw = RawInputs(spark, raw_dir, stored=("facts",))
    # Momentum names commodities, which the continuous series stand for, and not single contracts.
    momentum = marts.momentum(raw.continuous_facts())
    return raw.facts(), raw.inflation(), raw.pressure(), raw.fx(), momentum, raw.raw("instruments")


def report_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row summary: top pressure and relief, commodity regime, FX context, momentum, coverage."""
    facts, inflation, pressure, fx, momentum, instruments = _report_inputs(spark, raw_dir)
    return summary_of(facts, inflation, pressure, fx, momentum, instruments)


def write_report_json(spark: SparkSession, raw_dir: str, path: str) -> DataFrame:
    """Build the dashboard report, write it as one JSON document to `path` and return its text."""
    payload = report_payload(*_report_inputs(spark, raw_dir))
    write_report(payload, path)
    return spark.read.text(path).withColumnRenamed("value", "report_json")


def build_report_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the dashboard report (metadata, KPIs, summary, charts) and return its JSON text."""
    return write_report_json(spark, raw_dir, f"{run_dir(spark, 'build_report_json')}/report")


def check_report_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The written report has every required key and all four headline commodities."""
    report = build_report_json(spark, raw_dir)
    return quality.check_report_keys(report, REQUIRED_REPORT_KEYS)


def refresh_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh of the seven tables into a fresh run folder; (table_name, row_count) per table."""
    return refresh_all(spark, raw_dir)


__all__ = [
    "build_report_json",
    "check_exposure_labels",
    "check_latest_in_range",
    "check_min_history",
    "check_positive_values",
    "check_report_contract",
    "check_required_underlyings",
    "check_sorted_output",
    "check_strict_ingest",
    "check_table_shapes",
    "refresh_marts",
    "report_summary",
    "report_json",
]
