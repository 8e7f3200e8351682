"""Operators on small hand-built frames with odd rows: repeats, corrections, ties, NaN, gaps.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from squeezelab import schemas
from squeezelab.operators import ingest, insights, marts, timeseries
from squeezelab.operators.combine import side_by_side

D = dt.date
TS = dt.datetime


def _instruments(spark):
    return spark.createDataFrame(
        [
            ("AA=F", "Cocoa", "continuous", None, "NYB", "America/New_York", 1, D(2019, 1, 1), None),
            ("BBH25", "Coffee", "future", "2025-03", "NYB", "America/New_York", 100, D(2019, 1, 1), None),
            ("CC=F", "Coffee", "continuous", None, "NYB", "America/New_York", 100, D(2019, 1, 1), None),
        ],
        schemas.INSTRUMENTS,
    )


def _bar(ticker, bar_time, close, received):
    return (ticker, bar_time, "1d", None, None, None, close, None, received)


def test_clean_bars_latest_correction_wins(spark):
    rows = [
        _bar("AA=F", "2024-01-01 00:00:00+09:00", 100.0, TS(2024, 1, 1, 1)),
        _bar("AA=F", "2024-01-01 00:00:00+09:00", 100.0, TS(2024, 1, 1, 1)),  # exact repeat
        _bar("AA=F", "2024-01-01T00:00:00+09:00", 105.0, TS(2024, 1, 3)),  # later correction
        _bar("AA=F", "2024-01-02 00:00:00-05:00", 7.0, TS(2024, 1, 2)),
        _bar("AA=F", "2024-01-02 00:00:00-05:00", 9.0, TS(2024, 1, 2)),  # same arrival: larger close
        _bar("AA=F", "2024-01-03 00:00:00-05:00", float("nan"), TS(2024, 1, 3)),  # NaN close
        _bar("AA=F", "2024-01-32 00:00:00-05:00", 1.0, TS(2024, 1, 3)),  # impossible day
        _bar("ZZ=F", "2024-01-02 00:00:00-05:00", 1.0, TS(2024, 1, 3)),  # unknown ticker
        _bar("BBH25", "2024-01-02 00:00:00-05:00", 250.0, TS(2024, 1, 2)),  # cents
        _bar("BBH25", "2024-01-04 00:00:00-05:00", 0.0, TS(2024, 1, 4)),  # zero price kept
        _bar("BBH25", "2024-01-05 00:00:00-05:00", None, TS(2024, 1, 5)),
    ]
    bars = spark.createDataFrame(rows, schemas.PRICE_BARS)
    previous_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = sorted(tuple(r) for r in ingest.clean_price_bars(bars, _instruments(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous_zone)
    assert got == [
        ("AA=F", "Cocoa", "continuous", D(2024, 1, 1), 105.0),
        ("AA=F", "Cocoa", "continuous", D(2024, 1, 2), 9.0),
        ("BBH25", "Coffee", "future", D(2024, 1, 2), 2.5),
        ("BBH25", "Coffee", "future", D(2024, 1, 4), 0.0),
    ]
    rejects = ingest.price_bar_rejects(bars, _instruments(spark))
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["bad_time", "null_price", "null_price", "unknown_ticker"]


def test_fx_ingest_and_rejects(spark):
    fx = spark.createDataFrame(
        [
            ("k", "USD", "EUR", "2024-01-02", "n/a", "A", "t"),
            ("k", "USD", "EUR", "2024-01-02", "1.1", "A", "t"),
            ("k", "USD", "EUR", "2024-01-03", "1.2", "A", "t"),
            ("k", "USD", "EUR", "2024-01-03", "1.15", "A", "t"),
            ("k", "USD", "EUR", "2024-01-03", "1.15", "A", "t"),
            ("k", "USD", "EUR", "2024-01-32", "1.1", "A", "t"),
            ("k", "USD", "EUR", "2024-02-30", "NaN", "A", "t"),
            ("k", "USD", "EUR", "2024-01-04", "", "A", "t"),
            ("k", "USD", "EUR", "2024-01-05", None, "M", "t"),
        ],
        schemas.FX_RATES,
    )
    clean = sorted(tuple(r) for r in ingest.clean_fx_rates(fx).collect())
    assert clean == [("USD", D(2024, 1, 2), 1.1), ("USD", D(2024, 1, 3), 1.15)]
    rejects = sorted((r.time_period, r.reason) for r in ingest.fx_rejects(fx).collect())
    assert rejects == [
        ("2024-01-02", "bad_value"), ("2024-01-04", "bad_value"), ("2024-01-05", "bad_value"),
        ("2024-01-32", "bad_date"), ("2024-02-30", "bad_date"),
    ]


def test_cpi_latest_release_and_nan(spark):
    series = spark.createDataFrame(
        [("001", "Meat", "FR", "EUR", None, "All", 2015, "t")], schemas.CPI_SERIES
    )

    def obs(*pairs):
        return [dict(time_period=t, obs_value=v, obs_status="A") for t, v in pairs]

    releases = spark.createDataFrame(
        [
            ("001", TS(2024, 2, 1), obs(("2024-01", "100.0"), ("2023-12", "99.0"), ("2023-11", "NaN"), ("2023-10", ""))),
            ("001", TS(2024, 2, 1), obs(("2024-01", "100.0"))),  # repeated release
            ("001", TS(2024, 3, 1), obs(("2024-01", "101.0"), ("2024-02-01", "102.0"), ("bad", "1"))),
            ("001", TS(2024, 3, 1), obs(("2024-01", "101.5"))),  # same release time: largest wins
            ("999", TS(2024, 3, 1), obs(("2024-01", "5"))),  # unlisted
        ],
        schemas.CPI_RELEASES,
    )
    clean = sorted(tuple(r) for r in ingest.clean_cpi_observations(releases, series).collect())
    assert clean == [
        ("001", "Meat", D(2023, 11, 1), None),
        ("001", "Meat", D(2023, 12, 1), 99.0),
        ("001", "Meat", D(2024, 1, 1), 101.5),
        ("001", "Meat", D(2024, 2, 1), 102.0),
    ]
    reasons = sorted(r.reason for r in ingest.cpi_rejects(releases, series).collect())
    assert reasons == ["bad_period", "bad_value", "unlisted_series"]


def test_products_absent_and_null_keys(spark):
    docs = spark.createDataFrame(
        [
            ("001", TS(2024, 1, 1), 5, ["en:france"], '{"_id": "001", "product_name": "A", "brands": " X ,Y", "categories": "Cafés", "nutriscore_grade": "b"}'),
            ("002", TS(2024, 1, 1), 4, [], '{"_id": "002", "product_name": "B", "brands": "", "origins": null}'),
            ("003", TS(2024, 1, 1), 3, None, '{"_id": "003", "product_name": "C", "brands": "Z", "origins": ""}'),
            ("004", TS(2024, 1, 1), 2, None, '{"_id": "004", "product_name": null, "brands": "Z"}'),
            ("005", TS(2024, 1, 1), 1, None, '{"_id": "005", "product_name": "old", "brands": "Z"}'),
            ("005", TS(2024, 6, 1), 1, None, '{"_id": "005", "product_name": "new", "brands": "Z", "origins": "Ghana"}'),
            ("006", TS(2024, 1, 1), 1, None, '{"_id": "006", "product_name": "N", "brands": null}'),
        ],
        schemas.PRODUCT_DOCS,
    )
    got = {r.code: r for r in ingest.clean_products(docs).collect()}
    assert sorted(got) == ["001", "002", "003", "005"]
    assert (got["001"].brand, got["001"].category, got["001"].nutriscore, got["001"].origin_country) == ("X", "Cafés", "B", "Unknown")
    assert got["002"].brand == "" and got["002"].origin_country is None
    assert got["003"].origin_country == ""
    assert got["005"].product_name == "new" and got["005"].origin_country == "Ghana"


def test_row_offsets_and_rolling_mean(spark):
    months = [D(2023, m, 1) for m in range(1, 13) if m != 6] + [D(2024, 1, 1), D(2024, 2, 1)]
    df = spark.createDataFrame([("s", d, float(i + 1)) for i, d in enumerate(months)], "idbank string, date date, v double")
    rows = df.select("date", timeseries.pct_change("v", 12, ["idbank"]).alias("yoy"),
                     timeseries.rolling_mean("v", 13, ["idbank"]).alias("avg")).orderBy("date").collect()
    assert [r.yoy is not None for r in rows] == [False] * 12 + [True]
    assert rows[-1].yoy == (13.0 - 1.0) / 1.0 * 100
    assert rows[0].avg == 1.0 and rows[1].avg == 1.5 and rows[12].avg == 7.0


def test_monthly_last_keeps_null_and_latest_non_null_skips_it(spark):
    df = spark.createDataFrame(
        [("t", D(2024, 3, 4), 5.0), ("t", D(2024, 3, 25), None)], "ticker string, date date, v double"
    )
    last = timeseries.monthly_last(df, ["v"], ["ticker"]).collect()
    assert [(r.date, r.v) for r in last] == [(D(2024, 3, 1), None)]
    latest = timeseries.latest_non_null(df, ["ticker"], ["v"]).collect()
    assert [(r.date, r.v) for r in latest] == [(D(2024, 3, 25), 5.0)]
    valid = timeseries.monthly_last_valid(df, "v", ["ticker"]).collect()
    assert [(r.date, r.v) for r in valid] == [(D(2024, 3, 1), 5.0)]


def test_momentum_slice_then_changes(spark):
    start = D(2024, 1, 1)
    weekly = spark.createDataFrame(
        [("t", "U", "future", start + dt.timedelta(weeks=i), float(100 + i)) for i in range(20)],
        "ticker string, underlying string, kind string, date date, price_usd double",
    )
    m = marts.momentum(marts.fact_commodities(weekly)).collect()
    assert len(m) == 16
    assert sum(r.change_4w_pct is not None for r in m) == 12
    assert sum(r.change_12w_pct is not None for r in m) == 4


def test_pressure_joins(spark):
    inflation = spark.createDataFrame(
        [
            (D(2024, 1, 1), "i1", "Linked", 100.0, 3.0, None),
            (D(2024, 2, 1), "i1", "Linked", 101.0, None, None),  # no price that month
            (D(2024, 3, 1), "i1", "Linked", 102.0, 1.0, None),  # no FX that month
            (D(2024, 1, 1), "i2", "Unlinked", 100.0, 2.0, None),
        ],
        schemas.FACT_INFLATION,
    )
    facts = spark.createDataFrame(
        [
            (D(2024, 1, 29), "AA=F", "Cocoa", 10.0, None, None, 10.0, "continuous"),
            (D(2024, 3, 4), "AA=F", "Cocoa", 12.0, None, 20.0, 11.0, "continuous"),
            (D(2024, 2, 5), "AAH24", "Cocoa", 99.0, None, 99.0, 99.0, "future"),
        ],
        "date date, ticker string, underlying string, price_usd double, wow_change_pct double, "
        "yoy_change_pct double, rolling_13w_avg double, kind string",
    )
    fx = spark.createDataFrame([("USD", D(2024, 1, 1), 1.1, 2.0), ("GBP", D(2024, 3, 1), 0.9, 1.0)], schemas.FACT_FX)
    links = spark.createDataFrame([("Linked", "Cocoa"), ("Linked", "Cocoa")], schemas.CATEGORY_LINKS)
    got = sorted(tuple(r) for r in marts.category_pressure(inflation, facts, fx, links).collect())
    assert got == [
        (D(2024, 1, 1), "i1", "Linked", 100.0, 3.0, "Cocoa", 10.0, None, 1.1, 2.0, -3.0),
        (D(2024, 3, 1), "i1", "Linked", 102.0, 1.0, "Cocoa", 12.0, 20.0, None, None, 19.0),
    ]


def _latest(spark, rows):
    return spark.createDataFrame(
        rows,
        "idbank string, inflation_category string, commodity string, date date, cost_squeeze_score double, "
        "commodity_yoy_pct double, yoy_inflation_pct double",
    )


def test_top_pressure_and_relief(spark):
    neg = _latest(spark, [("a", "C", "X", D(2024, 1, 1), -1.0, 1.0, 2.0), ("b", "C", "X", D(2024, 1, 1), -5.0, 1.0, 6.0)])
    assert [r.score for r in insights.top_pressure(neg).collect()] == [-1.0]
    assert [r.score for r in insights.top_relief(neg).collect()] == [-5.0]
    pos = _latest(spark, [("a", "C", "X", D(2024, 1, 1), 0.0, 1.0, 1.0), ("b", "C", "Y", D(2024, 1, 1), 2.0, 3.0, 1.0),
                          ("a", "C", "Y", D(2024, 1, 1), 2.0, 3.0, 1.0)])
    top = insights.top_pressure(pos).collect()
    assert [(r.idbank, r.commodity, r.score) for r in top] == [("a", "Y", 2.0)]  # tie to the smallest pair
    assert insights.top_relief(pos).count() == 0
    assert insights.top_pressure(pos.limit(0)).count() == 0


def test_sample_brands_first_distinct_in_id_order(spark):
    brands = ["B", "A", "B", None, "C", "D", "E", "F"]
    dim = spark.createDataFrame(
        [(f"c{i}", f"p{i}", "n", b, "x", None, None, 1, "Cocoa") for i, b in enumerate(brands)], schemas.DIM_PRODUCT
    )
    got = insights.sample_brands(dim).collect()
    assert [(r.commodity, r.sample_brands) for r in got] == [("Cocoa", "B, A, C, D, E")]


def test_fx_context_needs_four_months(spark):
    fx = spark.createDataFrame(
        [("USD", D(2024, m, 1), 1.0 + m / 10, None) for m in (1, 2, 3)] + [("GBP", D(2024, m, 1), 2.0, None) for m in range(1, 6)],
        schemas.FACT_FX,
    )
    got = {r.currency: r for r in insights.fx_context(fx).collect()}
    assert got["USD"].latest == 1.3 and got["USD"].change_3m_pct is None
    assert got["GBP"].change_3m_pct == 0.0


def test_momentum_leaders_rank_nulls_last(spark):
    m = spark.createDataFrame(
        [(D(2024, 1, 1), "a", 1.0, None, None, 1.0, None), (D(2024, 1, 1), "b", 1.0, None, None, 2.0, 5.0),
         (D(2024, 1, 1), "c", 1.0, None, None, 3.0, -5.0)],
        schemas.MART_MOMENTUM,
    )
    r = insights.momentum_leaders(m).collect()[0]
    assert (r.leader, r.leader_change_12w_pct, r.laggard, r.laggard_change_12w_pct) == ("b", 5.0, "c", -5.0)


def test_fx_adjusted_pressure_converts_into_the_series_currency(spark):
    # made-up series: one in euros, one in dollars, one in pounds whose February rate is missing
    pressure = spark.createDataFrame(
        [
            (D(2024, 1, 1), s, "Cat", "Cocoa", 100.0, 1.0, 2.0, 0.0)
            for s in ("E", "U", "G")
        ] + [
            (D(2024, 2, 1), s, "Cat", "Cocoa", 110.0, 1.1, 3.0, 0.0)
            for s in ("E", "U", "G")
        ] + [
            (D(2024, 3, 1), s, "Cat", "Cocoa", 121.0, 1.1, 1.0, 0.0)
            for s in ("E", "U", "G")
        ],
        "date date, idbank string, inflation_category string, commodity string, commodity_price_usd double, "
        "fx_eur_usd double, yoy_inflation_pct double, cost_squeeze_score double",
    )
    series = spark.createDataFrame([("E", "EUR"), ("U", "USD"), ("G", "GBP")], "idbank string, currency string")
    fx = spark.createDataFrame(
        [("GBP", D(2024, 1, 1), 0.8), ("GBP", D(2024, 3, 1), 0.9), ("USD", D(2024, 1, 1), 1.0)],
        "currency string, date date, fx_rate double",
    )
    out = insights.fx_adjusted_pressure(pressure, series, fx, months=1)
    got = {(r.idbank, r.date.month): (r.commodity_price_local, r.commodity_local_yoy_pct, r.fx_adjusted_score) for r in out.collect()}
    assert got[("U", 2)][0] == 110.0 and abs(got[("U", 2)][1] - 10.0) < 1e-9
    # in euros the dollar rally cancels the price rise: 100/1.0 -> 110/1.1
    assert abs(got[("E", 2)][0] - 100.0) < 1e-9 and abs(got[("E", 2)][1]) < 1e-9
    assert abs(got[("E", 2)][2] - (0.0 - 3.0)) < 1e-9
    # no pound rate in February: no local price, and March has no base to compare with
    assert got[("G", 2)][0] is None and got[("G", 3)][1] is None
    assert abs(got[("G", 1)][0] - 80.0) < 1e-9 and got[("G", 1)][1] is None
    assert abs(got[("G", 3)][2] - (0.0 - 1.0)) < 1e-9


def test_rebased_index_first_month_given_month_and_zero_base(spark):
    # made-up monthly prices; series z starts at zero, so it has no usable base
    rows = [("c", D(2024, 1, 1), 50.0), ("c", D(2024, 2, 1), 75.0), ("c", D(2024, 3, 1), 100.0),
            ("z", D(2024, 1, 1), 0.0), ("z", D(2024, 2, 1), 4.0)]
    df = spark.createDataFrame(rows, "underlying string, date date, price_usd double")
    first = {(r.underlying, r.date.month): r.index_100 for r in insights.rebased_index(df, ["underlying"]).collect()}
    assert first[("c", 1)] == 100.0 and first[("c", 2)] == 150.0 and first[("c", 3)] == 200.0
    assert first[("z", 1)] is None and first[("z", 2)] is None
    given = {(r.underlying, r.date.month): r.index_100 for r in insights.rebased_index(df, ["underlying"], base_month="2024-03").collect()}
    assert given[("c", 1)] == 50.0 and given[("c", 3)] == 100.0 and given[("z", 2)] is None


def test_history_window_trailing_days_or_fixed_start(spark):
    df = spark.createDataFrame([(D(2023, 6, 30),), (D(2023, 7, 1),), (D(2026, 6, 30),), (D(2026, 7, 1),)], "date date")
    trailing = [r.date for r in timeseries.history_window(df, "2026-06-30", days=1095).orderBy("date").collect()]
    assert trailing == [D(2023, 7, 1), D(2026, 6, 30)]
    fixed = [r.date for r in timeseries.history_window(df, "2026-06-30", start="2020-01-01").orderBy("date").collect()]
    assert fixed == [D(2023, 6, 30), D(2023, 7, 1), D(2026, 6, 30)]


def test_side_by_side_keeps_one_row_and_nulls_for_empty_frames(spark):
    a = spark.range(1).select(F.lit(1.5).alias("a"))
    b = spark.range(1).select(F.create_map(F.lit("k"), F.lit(2)).alias("m"))
    empty = spark.range(0).select(F.lit("x").alias("e"))
    rows = side_by_side([a, b, empty]).collect()
    assert len(rows) == 1 and rows[0].a == 1.5 and rows[0].m == {"k": 2} and rows[0].e is None
    try:
        side_by_side([a, a])
    except ValueError:
        pass
    else:
        raise AssertionError("repeated column names must be refused")


def test_complete_matrix_fills_missing_pairs_with_zero(spark):
    cells = spark.createDataFrame(
        [("Bread", "Wheat", 2.0), ("Meat", "Soy", None), ("Meat", "Wheat", -1.0)],
        "inflation_category string, commodity string, v double",
    )
    got = {(r.inflation_category, r.commodity): r.v for r in insights.complete_matrix(cells, "v").collect()}
    assert got == {("Bread", "Soy"): 0.0, ("Bread", "Wheat"): 2.0, ("Meat", "Soy"): 0.0, ("Meat", "Wheat"): -1.0}
    assert insights.complete_matrix(cells.where(F.lit(False)), "v").count() == 0


def test_pass_through_lag_finds_the_delay(spark):
    # made-up series: CPI YoY repeats the commodity YoY three months later; a short pair has too few rows
    months = [D(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    cost = [float((i * 7) % 11 - 5) for i in range(30)]
    rows = [("A", "Cocoa", m, cost[i], cost[i - 3] if i >= 3 else None) for i, m in enumerate(months)]
    rows += [("B", "Cocoa", m, cost[i], cost[i]) for i, m in enumerate(months[:8])]
    pressure = spark.createDataFrame(rows, "idbank string, commodity string, date date, commodity_yoy_pct double, yoy_inflation_pct double")
    got = {r.idbank: r for r in insights.pass_through_lag(pressure).collect()}
    assert got["A"].best_lag_months == 3 and abs(got["A"].correlation - 1.0) < 1e-9 and got["A"].n_months == 27
    assert got["B"].best_lag_months is None and got["B"].correlation is None and got["B"].n_months is None
