"""The refresh as a scheduler runs it: again and again, on lasting tables.

Every run turns what was delivered into clean inputs, replaces the stored ones that the delivery has rows for, and rebuilds all
marts from the stored inputs. A feed that is late, empty or missing therefore changes nothing: its table keeps what earlier
runs brought, and the marts are built as if the feed had stood still.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.operators import ingest, marts
from squeezelab.operators.timeseries import weekly_close
from squeezelab.plans.refresh import SORT_ORDER, build_tables
from squeezelab.schemas import CLEAN_TABLES, MART_TABLES, RAW_SCHEMAS
from squeezelab.sources.lasting import read_lasting, replace_table
from squeezelab.sources.tables import read_optional
from squeezelab.workspace import table_path

#: Feeds that a run can do without, and those lists that every run needs.
FEEDS = ("price_bars", "fx_rates", "cpi_releases", "product_docs")
LISTS = ("instruments", "cpi_series", "category_links")


def read_delivery(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame | None]:
    """The raw tables of one delivery folder; those that are not there come out as None."""
    return {name: read_optional(spark, table_path(raw_dir, name), RAW_SCHEMAS[name]) for name in FEEDS + LISTS}


def store_clean_inputs(spark: SparkSession, delivery: Mapping[str, DataFrame | None], tables_dir: str) -> dict[str, DataFrame | None]:
    """Replace the clean inputs that the delivery has rows for; returns all inputs as they are stored then."""
    makers = {
        "clean_price_bars": ("price_bars", lambda bars: ingest.clean_price_bars(bars, delivery["instruments"])),
        "clean_fx_rates": ("fx_rates", ingest.clean_fx_rates),
        "clean_cpi_observations": ("cpi_releases", lambda releases: ingest.clean_cpi_observations(releases, delivery["cpi_series"])),
        "clean_products": ("product_docs", ingest.clean_products),
    }
    stored = {}
    for name, (feed, clean) in makers.items():
        path, raw = f"{tables_dir}/{name}", delivery.get(feed)
        written = replace_table(clean(raw), path, allow_empty=False) if raw is not None else None
        stored[name] = written if written is not None else read_lasting(spark, path, CLEAN_TABLES[name])
    return stored


def run_refresh(spark: SparkSession, delivery: Mapping[str, DataFrame | None], tables_dir: str) -> DataFrame:
    """One scheduled run on the lasting tables under `tables_dir`; returns what each of the seven marts then holds.

    `delivery` has the raw tables by name. The `FEEDS` may be empty, None or absent, the `LISTS` must be there. Without
    any catalogue so far, dim_product is not written. Columns: table_name, row_count, last_date (the latest date,
    null for dim_product and empty tables). The result reads the versions this run left in force, whatever later runs do.
    """
    stored = store_clean_inputs(spark, delivery, tables_dir)

    def known(name: str) -> DataFrame:
        return stored[name] if stored[name] is not None else spark.createDataFrame([], CLEAN_TABLES[name])

    in_force: dict[str, DataFrame | None] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        in_force[name] = replace_table(df, f"{tables_dir}/{name}", SORT_ORDER.get(name))
        return in_force[name]

    build_tables(
        write,
        marts.fact_commodities(weekly_close(known("clean_price_bars"))),
        marts.fact_inflation(known("clean_cpi_observations")),
        marts.fact_fx(known("clean_fx_rates")),
        stored["clean_products"],
        delivery["category_links"],
        delivery["instruments"],
    )
    return reduce(DataFrame.unionByName, (_holds(spark, name, in_force.get(name)) for name in MART_TABLES))


def _holds(spark: SparkSession, name: str, table: DataFrame | None) -> DataFrame:
    table = table if table is not None else spark.createDataFrame([], MART_TABLES[name])
    last = F.max("date") if "date" in table.columns else F.lit(None).cast("date")
    return table.agg(F.count(F.lit(1)).alias("row_count"), last.alias("last_date")).select(
        F.lit(name).alias("table_name"), "row_count", "last_date"
    )


def refresh_from_folder(spark: SparkSession, raw_dir: str, tables_dir: str) -> DataFrame:
    """`run_refresh` with the delivery in `raw_dir`, where feeds may be missing."""
    return run_refresh(spark, read_delivery(spark, raw_dir), tables_dir)
