"""Lasting tables and the scheduled refresh that keeps them."""

from __future__ import annotations

import os

import pytest

from helpers import spark_rows
from squeezelab import schemas
from squeezelab.operators import marts
from squeezelab.plans import jobs, scheduled
from squeezelab.plans.refresh import refresh_tables
from squeezelab.sources.lasting import current_version, read_lasting, replace_table


def test_a_version_counts_once_it_is_complete(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert read_lasting(spark, path, df.schema) is None
    first = replace_table(df, path)
    df.limit(1).write.parquet(f"{path}/data-000002")  # what a run leaves that stops before it switches
    assert spark_rows(read_lasting(spark, path, df.schema)) == [(1,), (2,)]
    replace_table(df.where("x = 2"), path)
    assert spark_rows(read_lasting(spark, path, df.schema)) == [(2,)]
    assert spark_rows(first) == [(1,), (2,)]  # readers of the old version are not disturbed


def test_an_empty_batch_keeps_the_table(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,)], "x int")
    assert replace_table(df.where("false"), path, allow_empty=False) is None
    replace_table(df, path, allow_empty=False)
    assert replace_table(df.where("false"), path, allow_empty=False) is None
    assert current_version(spark, path) == 1
    assert spark_rows(read_lasting(spark, path, df.schema)) == [(1,)]
    assert spark_rows(replace_table(df.where("false"), path)) == []


@pytest.fixture
def delivery(spark, small_dir):
    return scheduled.read_delivery(spark, small_dir)


def figures(run):
    return {r.table_name: (r.row_count, r.last_date) for r in run.collect()}


def test_scheduled_runs_keep_what_a_delivery_lacks(spark, small_dir, tmp_path, delivery):
    tables = str(tmp_path / "tables")
    early = delivery | {"price_bars": delivery["price_bars"].where("received_at < '2024-01-01'"), "product_docs": None}
    first = figures(scheduled.run_refresh(spark, early, tables))
    assert first["dim_product"] == (0, None)
    assert 0 < first["fact_commodities"][0] and str(first["fact_commodities"][1]) < "2024-01-02"

    nothing = {name: None if name in scheduled.FEEDS else df for name, df in delivery.items()}
    assert figures(scheduled.run_refresh(spark, nothing, tables)) == first
    empty = delivery | {name: delivery[name].where("false") for name in scheduled.FEEDS}
    assert figures(scheduled.run_refresh(spark, empty, tables)) == first

    full = scheduled.refresh_from_folder(spark, small_dir, tables)
    rebuilt = refresh_tables(spark, small_dir, str(tmp_path / "marts"))
    for name, table in rebuilt.items():
        stored = read_lasting(spark, f"{tables}/{name}", schemas.MART_TABLES[name])
        assert stored.exceptAll(table).count() == 0 and table.exceptAll(stored).count() == 0
    assert {name: n for name, (n, _) in figures(full).items()} == {name: table.count() for name, table in rebuilt.items()}


def test_jobs_keep_their_lasting_tables(spark, small_dir, tmp_path):
    tables, no_feeds = str(tmp_path / "tables"), tmp_path / "raw"
    no_feeds.mkdir()
    assert jobs.build_dim_product(spark, str(no_feeds), tables).count() == 0
    products = jobs.build_dim_product(spark, small_dir, tables).count()
    assert products > 0 and jobs.build_dim_product(spark, str(no_feeds), tables).count() == products

    rates = jobs.ingest_fx_rates(spark, small_dir, tables).count()
    raw = spark.read.parquet(os.path.join(small_dir, "fx_rates.parquet"))
    raw.where("false").write.parquet(str(no_feeds / "fx_rates.parquet"))
    assert rates > 0 and jobs.ingest_fx_rates(spark, str(no_feeds), tables).count() == rates


def test_marts_without_any_price(spark, delivery, tmp_path):
    """Only rates have come so far: their table is there, all others are empty."""
    only_rates = {name: df for name, df in delivery.items() if name in ("fx_rates", *scheduled.LISTS)}
    run = figures(scheduled.run_refresh(spark, only_rates, str(tmp_path / "tables")))
    expected = marts.fact_fx(scheduled.ingest.clean_fx_rates(delivery["fx_rates"])).count()
    assert {name: n for name, (n, _) in run.items()} == dict.fromkeys(schemas.MART_TABLES, 0) | {"fact_fx": expected}


def test_a_strict_ingest_fails_on_malformed_text_and_changes_nothing(spark, tmp_path):
    raw, tables = str(tmp_path / "raw"), str(tmp_path / "tables")
    columns = "series_key string, currency string, currency_denom string, time_period string, obs_value string, obs_status string, title string"

    def deliver(*rates):
        rows = [("k", "USD", "EUR", day, value, "A", "t") for day, value in rates]
        spark.createDataFrame(rows, columns).write.mode("overwrite").parquet(f"{raw}/fx_rates.parquet")
        return spark_rows(jobs.ingest_fx_rates(spark, raw, tables, strict=True).select("rate"))

    assert deliver(("2025-01-02", "1.1"), ("2025-01-03", None), ("2025-01-03", "n/a")) == [(1.1,)]
    with pytest.raises(Exception, match="malformed TIME_PERIOD: 2025-01-32"):
        deliver(("2025-01-04", "1.2"), ("2025-01-32", "1.3"))
    assert spark_rows(read_lasting(spark, f"{tables}/clean_fx_rates", schemas.CLEAN_FX).select("rate")) == [(1.1,)]

    series = spark.createDataFrame([("1", "Coffee")], "idbank string, category string")

    def release(idbank, period, value):
        obs = "idbank string, released_at timestamp, obs array<struct<time_period: string, obs_value: string, obs_status: string>>"
        return spark.createDataFrame([(idbank, None, [(period, value, "A")])], obs)

    for idbank, period, value in (("2", "June", "x"), ("1", "June", None), ("1", "", "x"), ("1", "2025-06", "NaN")):
        scheduled.ingest.clean_cpi_observations(release(idbank, period, value), series, strict=True).collect()
    for period, value in (("June", "1.0"), ("2025-06", "x")):
        with pytest.raises(Exception, match="malformed observation: 1"):
            scheduled.ingest.clean_cpi_observations(release("1", period, value), series, strict=True).collect()
