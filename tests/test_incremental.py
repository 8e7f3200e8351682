"""Restartable jobs: upserts stopped and resumed, the weekly-close stream restarted, guarded writes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from squeezelab import schemas
from squeezelab.operators import ingest, timeseries
from squeezelab.plans.refresh import refresh_marts
from squeezelab.sources.tables import read_raw, read_table
from squeezelab.streaming import upsert
from squeezelab.streaming.weekly import read_weekly_close, start_weekly_close


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _until(df, arrival, share):
    """Rows up to an arrival inside a window, half of that very instant's rows among them."""
    cut = df.agg(F.expr(f"percentile_approx({arrival}, {share})")).first()[0]
    at_cut = (F.col(arrival) == F.lit(cut)) & (F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)
    return df.where((F.col(arrival) < F.lit(cut)) | at_cut)


def test_upsert_bars_takes_what_a_growing_feed_adds(spark, odd_dir, tmp_path):
    bars, instruments = read_raw(spark, odd_dir, "price_bars"), read_raw(spark, odd_dir, "instruments")
    target = str(tmp_path / "bars")
    every = dt.timedelta(days=365)
    for share in (0.3, 0.5, 0.55):
        part = _until(bars, "received_at", share)
        _same(upsert.upsert_price_bars(spark, part, instruments, target, every), ingest.clean_price_bars(part, instruments))
    # new and corrected bars arrive in the window merged last, at its latest instant and after it
    last = upsert.last_commit(spark, target)[1]
    some = ingest.clean_price_bars(part, instruments).select("ticker").distinct().limit(3)
    more = bars.join(some, "ticker", "left_semi").where("close > 0").withColumn("close", F.col("close") * 2)
    grown = part.unionByName(more.withColumn("received_at", F.lit(last))).unionByName(
        more.limit(20).withColumn("received_at", F.lit(last) + F.expr("INTERVAL 1 DAY")).withColumn("close", F.col("close") * 3)
    )
    final = upsert.upsert_price_bars(spark, grown, instruments, target, every)
    _same(final, ingest.clean_price_bars(grown, instruments))
    _same(upsert.upsert_price_bars(spark, grown, instruments, target, every), final)


def test_upsert_cpi_takes_what_a_growing_feed_adds(spark, odd_dir, tmp_path):
    releases, series = read_raw(spark, odd_dir, "cpi_releases"), read_raw(spark, odd_dir, "cpi_series")
    target = str(tmp_path / "cpi")
    every = dt.timedelta(days=365)
    for share in (0.4, 0.6, 0.63, 1.0):
        part = _until(releases, "released_at", share) if share < 1 else releases
        _same(upsert.upsert_cpi_vintages(spark, part, series, target, every), ingest.clean_cpi_observations(part, series))


def test_weekly_close_stream_restart_picks_up_late_rows(spark, small_dir, tmp_path):
    bars = read_raw(spark, small_dir, "price_bars")
    instruments = read_raw(spark, small_dir, "instruments")
    landing, ckpt, updates = (str(tmp_path / n) for n in ("landing", "ckpt", "updates"))
    cut = bars.agg(F.expr("percentile_approx(received_at, 0.6)")).first()[0]
    early = bars.where(F.col("received_at") < F.lit(cut))
    late = bars.where(F.col("received_at") >= F.lit(cut))
    for part in (early.where(F.col("received_at") < F.lit(cut - dt.timedelta(days=200))),
                 early.where(F.col("received_at") >= F.lit(cut - dt.timedelta(days=200)))):
        part.coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(schemas.PRICE_BARS).option("maxFilesPerTrigger", 1).parquet(landing)
        q = start_weekly_close(stream, instruments, ckpt, updates, available_now=True)
        q.awaitTermination()
        assert q.exception() is None

    run()
    _same(read_weekly_close(spark, updates), timeseries.weekly_close(ingest.clean_price_bars(early, instruments)))
    late.coalesce(1).write.mode("append").parquet(landing)
    run()  # restart from the checkpoint: only the new file is read, late bars update old weeks
    _same(read_weekly_close(spark, updates), timeseries.weekly_close(ingest.clean_price_bars(bars, instruments)))


def test_refresh_without_catalogue_keeps_dim_product(spark, small_dir, tmp_path):
    marts = str(tmp_path / "marts")
    first = {r.table_name: r.row_count for r in refresh_marts(spark, small_dir, marts).collect()}
    assert len(first) == 7 and all(n > 0 for n in first.values())
    again = {r.table_name: r.row_count for r in refresh_marts(spark, small_dir, marts).collect()}
    assert again == first  # a rerun replaces, never appends

    no_catalogue = tmp_path / "raw"
    no_catalogue.mkdir()
    for name in schemas.RAW_SCHEMAS:
        if name != "product_docs":
            os.symlink(os.path.join(small_dir, f"{name}.parquet"), no_catalogue / f"{name}.parquet")
    third = {r.table_name: r.row_count for r in refresh_marts(spark, str(no_catalogue), marts).collect()}
    assert "dim_product" not in third and len(third) == 6
    kept = read_table(spark, os.path.join(marts, "dim_product.parquet"))
    assert kept.count() == first["dim_product"]


def test_upsert_recovers_from_a_stop_between_data_and_commit(spark, odd_dir, tmp_path):
    bars, instruments = read_raw(spark, odd_dir, "price_bars"), read_raw(spark, odd_dir, "instruments")
    target = str(tmp_path / "bars")
    every = dt.timedelta(days=365)
    upsert.upsert_price_bars(spark, _until(bars, "received_at", 0.4), instruments, target, every)
    seq = upsert.last_commit(spark, target)[0]
    # a crash after the next window wrote data but before its commit record: made-up junk rows
    junk = ingest.clean_price_bars(bars, instruments).limit(5).withColumn("price_usd", F.lit(-1.0))
    junk.withColumn("received_at", F.current_timestamp()).withColumn("close", F.lit(-1.0)).select(
        "ticker", "bar_date", "received_at", "close", "underlying", "kind", "price_usd"
    ).write.parquet(f"{target}/v-{seq + 1:06d}/month_key=2099-01")
    final = upsert.upsert_price_bars(spark, bars, instruments, target, every)
    _same(final, ingest.clean_price_bars(bars, instruments))
