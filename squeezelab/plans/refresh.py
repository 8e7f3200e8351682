"""Full refresh of the seven dimension, fact and mart tables from the raw tables.

Facts are written first; the marts and the date dimension then read the written facts back, so
each expensive input (the price-bar scan and its dedup) runs once per refresh and a lost executor
re-reads files instead of recomputing the whole lineage. Every table is overwritten (a rerun
replaces, never appends). With no catalogue dump, dim_product is skipped and an existing one kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.operators import marts
from squeezelab.operators.ingest import clean_products
from squeezelab.plans.inputs import RawInputs
from squeezelab.schemas import PRODUCT_DOCS
from squeezelab.sources.sinks import write_table
from squeezelab.sources.tables import read_optional
from squeezelab.workspace import run_dir, table_path

# Declared storage order of every sorted table.
SORT_ORDER: dict[str, tuple[str, ...]] = {
    "dim_date": ("date",),
    "fact_commodities": ("ticker", "date"),
    "fact_inflation": ("idbank", "date"),
    "fact_fx": ("currency", "date"),
    "mart_category_pressure": ("date", "inflation_category", "idbank", "commodity"),
    "mart_momentum": ("ticker", "date"),
}


def build_tables(
    write: Callable[[str, DataFrame], DataFrame],
    facts: DataFrame,
    inflation: DataFrame,
    fx: DataFrame,
    products: DataFrame | None,
    links: DataFrame,
    instruments: DataFrame,
) -> None:
    """Hand the seven tables to `write`, which stores a table and returns its scan; without `products`, all but dim_product."""
    facts = write("fact_commodities", facts.select(*marts.FACT_COMMODITY_COLUMNS))
    inflation = write("fact_inflation", inflation)
    fx = write("fact_fx", fx)

    # Fact rows are one-to-one with CPI months and price weeks, so the calendar reads them back.
    write("dim_date", marts.dim_date(inflation, facts))
    if products is not None:
        write("dim_product", marts.dim_product(products))
    write("mart_category_pressure", marts.category_pressure(inflation, facts, fx, links, instruments))
    write("mart_momentum", marts.momentum(facts))


def refresh_tables(spark: SparkSession, raw_dir: str, marts_dir: str) -> dict[str, DataFrame]:
    """Rebuild the tables under `marts_dir`; returns the scans of the tables written by this run."""
    raw = RawInputs(spark, raw_dir)
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_table(df, table_path(marts_dir, name), SORT_ORDER.get(name))
        return written[name]

    docs = read_optional(spark, table_path(raw_dir, "product_docs"), PRODUCT_DOCS)
    products = clean_products(docs) if docs is not None else None
    build_tables(write, raw.facts(), raw.inflation(), raw.fx(), products, raw.raw("category_links"), raw.raw("instruments"))
    return written


def table_counts(written: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per written table, as a union of count aggregations."""
    frames = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in written.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_marts(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Rebuild all marts from the raw tables; returns (table_name, row_count) per table written.

    Without `marts_dir`, the tables go to a fresh run folder under the shared work folder.
    """
    target = marts_dir or run_dir(spark, "refresh_marts")
    return table_counts(refresh_tables(spark, raw_dir, target))
