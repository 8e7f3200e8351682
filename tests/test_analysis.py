"""Jobs on shocks, forecasts, gaps and history: against SQL on the given tables, and on rows computed by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_rows, duck_with_marts, spark_rows
from squeezelab.operators import analysis_sql as sql
from squeezelab.operators import basket, forecast, futures, gaps, insights, marts, shocks
from squeezelab.operators.ingest import clean_products
from squeezelab.plans import analysis
from squeezelab.plans.inputs import RawInputs

CASES = {
    "roll_adjusted_index": (analysis.roll_adjusted_index, sql.ROLL_ADJUSTED_INDEX_SQL),
    "shock_episodes": (analysis.shock_episodes, sql.SHOCK_EPISODES_SQL),
    "category_vulnerability": (analysis.category_vulnerability, sql.CATEGORY_VULNERABILITY_SQL),
    "pass_through_forecast": (analysis.pass_through_forecast, sql.PASS_THROUGH_FORECAST_SQL),
    "forecast_backtest": (analysis.forecast_backtest, sql.FORECAST_BACKTEST_SQL),
    "basket_cost_pressure": (analysis.basket_cost_pressure, sql.BASKET_COST_PRESSURE_SQL),
    "brand_cost_exposure": (analysis.brand_cost_exposure, sql.BRAND_COST_EXPOSURE_SQL),
    "series_gaps": (analysis.series_gaps, sql.SERIES_GAPS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_with_marts(spark, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    job, statement = CASES[name]
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(con, statement), rel=1e-7, abs_tol=1e-7)


def test_squeeze_backtest_knows_what_each_instant_knew(spark, odd_dir):
    """Against the scores of raw tables from which everything that arrived later is taken out, one instant at a time."""
    instants = ["2025-09-01 00:00:00", "2026-06-01 00:00:00", "2024-02-15 12:30:00"]
    got = analysis.squeeze_backtest(spark, odd_dir, instants)
    final = {(r.date, r.idbank, r.commodity): r.cost_squeeze_score for r in RawInputs(spark, odd_dir).pressure().collect()}
    expected = []
    for instant in instants:
        raw = RawInputs(spark, odd_dir)
        for name, arrived in (("price_bars", "received_at"), ("cpi_releases", "released_at")):
            raw._memo[f"raw:{name}"] = raw.raw(name).where(F.col(arrived) < F.lit(f"{instant} UTC").cast("timestamp"))
        day = dt.date.fromisoformat(instant[:10])
        for r in insights.latest_squeeze(raw.pressure()).collect():
            expected.append((day, r.idbank, r.commodity, r.date, r.cost_squeeze_score, final.get((r.date, r.idbank, r.commodity))))
    assert len({r[0] for r in expected}) == 3
    assert_same_rows(spark_rows(got), sorted(expected, key=lambda r: tuple(str(x) if not isinstance(x, float) else "" for x in r)), rel=1e-9)


def test_product_history_gives_the_dimension_of_every_instant(spark, odd_dir):
    docs = RawInputs(spark, odd_dir).raw("product_docs")
    history = analysis.product_history(spark, odd_dir)
    columns = [c for c in history.columns if not c.startswith("valid_")]
    instants = [r[0] for r in docs.select("last_modified").orderBy(F.rand(1)).limit(3).collect()] + [dt.datetime(2030, 1, 1)]
    for instant in instants:
        at = F.lit(instant)
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*columns)
        dimension = marts.dim_product(clean_products(docs.where(F.col("last_modified") <= at))).select(*columns)
        assert spark_rows(valid) == spark_rows(dimension)
    touching = history.alias("a").join(history.alias("b"), (F.col("a.code") == F.col("b.code")) & (F.col("a.valid_to") == F.col("b.valid_from")))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    assert touching.select(F.forall(F.array(*same), lambda x: x).alias("same")).where("same").count() == 0


def month(n: int) -> dt.date:
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def test_an_index_across_contracts(spark):
    """A takes over from nobody at 10, B from A at 20: the jump from 11 to 20 is none of the index."""
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    bars = [("A", days[0], 10.0), ("A", days[1], 11.0), ("B", days[1], 16.0), ("B", days[2], 20.0), ("C", days[3], 7.0), ("A", days[4], 22.0), ("B", days[4], 0.0)]
    clean = spark.createDataFrame([(t, "Oats", "future", d, p) for t, d, p in bars], "ticker string, underlying string, kind string, bar_date date, price_usd double")
    due = spark.createDataFrame([("A", "future", "2025-02"), ("B", "future", "2025-03"), ("C", "future", "2025-04")], "ticker string, kind string, contract_month string")
    rows = [(r.ticker, round(r.price_index, 9)) for r in futures.roll_adjusted_index(clean, due).orderBy("bar_date").collect()]
    assert rows == [("A", 100.0), ("A", 110.0), ("B", 137.5), ("C", 137.5), ("A", 275.0)]


def test_the_front_contract_is_found_without_sorting_all_bars(spark):
    """Three contracts due together: the smallest ticker of the day is in front, and no bar is sorted to find it."""
    days = [dt.date(2025, 1, d) for d in range(1, 4)]
    bars = [("C", days[0], 8.0), ("B", days[0], 5.0), ("C", days[1], 10.0), ("A", days[2], 3.0), ("B", days[2], 6.0)]
    clean = spark.createDataFrame([(t, "Oats", "future", d, p) for t, d, p in bars], "ticker string, underlying string, kind string, bar_date date, price_usd double")
    due = spark.createDataFrame([(t, "future", "2025-02") for t in "BCA"], "ticker string, kind string, contract_month string")
    index = futures.roll_adjusted_index(clean, due)
    assert [(r.ticker, round(r.price_index, 9)) for r in index.orderBy("bar_date").collect()] == [("B", 100.0), ("C", 125.0), ("A", 125.0)]
    assert "SortAggregate" not in index._jdf.queryExecution().executedPlan().toString()


def test_episodes_end_where_a_month_is_missing(spark):
    yoy = {0: 20.0, 1: 40.0, 3: 12.0, 4: 10.0, 5: 11.0, 11: 50.0, 12: 30.0}
    points = spark.createDataFrame([(month(n), "1", "Oats", x, x / 4) for n, x in yoy.items()], "date date, idbank string, commodity string, commodity_yoy_pct double, yoy_inflation_pct double")
    rows = [tuple(r)[2:] for r in shocks.shock_episodes(points).orderBy("start_date").collect()]
    assert rows == [
        (month(0), month(1), 2, 40.0, 30.0, 7.5, 75.0),
        (month(3), month(3), 1, 12.0, 12.0, 3.0, 75.0),
        (month(5), month(5), 1, 11.0, 11.0, 2.75, 75.0),
        (month(11), month(12), 2, 50.0, 40.0, 10.0, 75.0),
    ]


def test_forecasts_match_months_by_the_calendar(spark):
    """CPI follows the commodity of two months before by the half plus one; month 7 is missing and loses its own pairs only."""
    rows = [(month(n), "1", "Oats", float(n * n % 17), 1 + 0.5 * ((n - 2) ** 2 % 17) if n > 1 else None) for n in range(20) if n != 7]
    pressure = spark.createDataFrame(rows, "date date, idbank string, commodity string, commodity_yoy_pct double, yoy_inflation_pct double")
    r = forecast.pass_through_forecast(pressure, horizon=2).first()
    assert (r.n_pairs, r.base_date, r.forecast_date) == (16, month(19), month(21))
    assert (r.slope, r.intercept, r.forecast_yoy_pct) == pytest.approx((0.5, 1.0, 1 + 0.5 * (19 * 19 % 17)))
    back = forecast.forecast_backtest(pressure, horizon=2).first()
    assert back.n_forecasts == 3 and back.forecast_error == pytest.approx(0.0, abs=1e-9) and back.unchanged_error > 0
    assert forecast.pass_through_forecast(pressure, horizon=2, min_pairs=17).count() == 0
    assert forecast.pass_through_forecast(pressure.withColumn("commodity_yoy_pct", F.lit(3.0)), horizon=2).count() == 0


def test_basket_weights_hold_until_the_next(spark):
    day = dt.date(2024, 1, 1)
    weights = [("FR", 2020, "Bread", 30.0, day), ("FR", 2020, "Bread", 20.0, day), ("FR", 2022, "Bread", None, day), ("FR", 2023, "Bread", 60.0, day), ("FR", 2019, "Sugar", 10.0, day)]
    weights = spark.createDataFrame(weights, "country string, weight_year int, category string, weight double, published_on date")
    links = spark.createDataFrame([("Bread", "Wheat"), ("Bread", "Wheat"), ("Bread", "Oats"), ("Sugar", "Sugar")], "category string, underlying string")
    months = [("Wheat", dt.date(2022, 5, 1), 10.0), ("Oats", dt.date(2022, 5, 1), 30.0), ("Sugar", dt.date(2022, 5, 1), -4.0), ("Wheat", dt.date(2023, 5, 1), 8.0), ("Sugar", dt.date(2018, 5, 1), 8.0)]
    months = spark.createDataFrame(months, "underlying string, date date, yoy_change_pct double")
    rows = [tuple(r)[1:] for r in basket.basket_cost_pressure(months, links, weights).orderBy("date", "category").collect()]
    assert rows == [
        ("Bread", dt.date(2022, 5, 1), 20.0, 75.0, 15.0),
        ("Sugar", dt.date(2022, 5, 1), -4.0, 25.0, -1.0),
        ("Bread", dt.date(2023, 5, 1), 8.0, 100.0, 8.0),
    ]


def test_gaps_lie_between_the_first_and_last_row(spark):
    rows = [("a", month(n)) for n in (0, 1, 4, 5, 7)] + [("b", month(3))]
    found = gaps.missing_months(spark.createDataFrame(rows, "idbank string, date date"), "idbank", "cpi").orderBy("first_missing").collect()
    assert [tuple(r) for r in found] == [("cpi", "a", month(2), month(3), 2), ("cpi", "a", month(6), month(6), 1)]
