"""Properties: the weekly close against a brute-force rebuild, scale and time-zone invariance.

Bars are generated with the feed's odd rows: repeats, corrections, equal arrival times, null and
NaN closes, impossible days and tickers missing from the catalogue. All rows are made up.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from squeezelab import schemas
from squeezelab.operators import ingest, marts
from squeezelab.plans.inputs import RawInputs

INSTRUMENTS = [
    ("AA=F", "Cocoa", "continuous", None, "NYB", "America/New_York", 1, dt.date(2019, 1, 1), None),
    ("BBH25", "Coffee", "future", "2025-03", "NYB", "America/New_York", 100, dt.date(2019, 1, 1), None),
]
START = dt.date(2024, 1, 1)

bar = st.tuples(
    st.sampled_from(["AA=F", "BBH25", "ZZ=F"]),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(["+09:00", "-05:00", "+00:00"]),
    st.booleans(),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0.5, max_value=500, allow_nan=False)),
    st.integers(min_value=0, max_value=5),
)


def _bar_row(ticker, day, offset, bad_day, close, arrival):
    d = START + dt.timedelta(days=day)
    text = f"{d.year}-{d.month:02d}-32 00:00:00{offset}" if bad_day else f"{d.isoformat()} 00:00:00{offset}"
    received = dt.datetime(2024, 3, 1) + dt.timedelta(hours=arrival)
    return (ticker, text, "1d", None, None, None, close, None, received)


def _expected_weekly(rows):
    divisors = {t: (u, k, div) for t, u, k, _, _, _, div, _, _ in INSTRUMENTS}
    best = {}
    for ticker, text, _, _, _, _, close, _, received in rows:
        if ticker not in divisors or close is None or math.isnan(close):
            continue
        try:
            day = dt.date.fromisoformat(text[:10])
        except ValueError:
            continue
        monday = day - dt.timedelta(days=day.weekday())
        key = (ticker, monday)
        cand = (day, received, close)
        if key not in best or cand > best[key]:
            best[key] = cand
    out = set()
    for (ticker, monday), (_, _, close) in best.items():
        underlying, kind, div = divisors[ticker]
        out.add((ticker, underlying, kind, monday, close / div))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=30).map(lambda bs: bs + bs[: len(bs) // 3]))
def test_weekly_close_matches_brute_force(spark, bars):
    rows = [_bar_row(*b) for b in bars]
    df = spark.createDataFrame(rows, schemas.PRICE_BARS)
    instruments = spark.createDataFrame(INSTRUMENTS, schemas.INSTRUMENTS)
    got = {tuple(r) for r in ingest.clean_weekly_close(df, instruments).collect()}
    assert got == _expected_weekly(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.floats(min_value=1, max_value=1000, allow_nan=False), min_size=60, max_size=70),
    st.floats(min_value=0.01, max_value=100, allow_nan=False),
)
def test_percent_changes_do_not_depend_on_the_price_scale(spark, prices, factor):
    weeks = [START + dt.timedelta(weeks=i) for i in range(len(prices))]
    rows = [("AA=F", "Cocoa", "continuous", d, p) for d, p in zip(weeks, prices)]
    cols = "ticker string, underlying string, kind string, date date, price_usd double"
    base = marts.fact_commodities(spark.createDataFrame(rows, cols))
    scaled_rows = [(t, u, k, d, p * factor) for t, u, k, d, p in rows]
    scaled = marts.fact_commodities(spark.createDataFrame(scaled_rows, cols))
    a = {r.date: r for r in base.collect()}
    b = {r.date: r for r in scaled.select("*", (F.col("rolling_13w_avg") / factor).alias("_mean")).collect()}
    for d, r in a.items():
        for c in ("wow_change_pct", "yoy_change_pct"):
            x, y = r[c], b[d][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (d, c)
        assert math.isclose(r.rolling_13w_avg, b[d]._mean, rel_tol=1e-9)


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    def build():
        raw = RawInputs(spark, odd_dir)
        rejects = ingest.price_bar_rejects(raw.raw("price_bars"), raw.raw("instruments")).drop("received_at")
        return [spark_rows(raw.pressure()), spark_rows(raw.clean_bars()), spark_rows(rejects)]

    before = spark.conf.get("spark.sql.session.timeZone")
    expected = build()
    try:
        for zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for got, want in zip(build(), expected):
                assert_same_rows(got, want, rel=1e-12, abs_tol=1e-9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
