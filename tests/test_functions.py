"""Column helpers on small hand-built frames, including odd rows (nulls, NaN, ties, bad text)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from squeezelab.functions import core
from squeezelab.functions import (
    calendar_parts,
    direction,
    first_token,
    format_period,
    monday_of,
    month_start,
    nan_to_null,
    parse_month_period,
    parse_number,
    parse_strict_date,
    risk_level,
    round_half_even,
    safe_pct,
    squeeze_score,
)
from squeezelab.operators.marts import classify_exposure
from squeezelab.operators.timeseries import monthly_last


def test_safe_pct_zero_and_null_base(spark):
    df = spark.createDataFrame([(110.0, 100.0), (0.0, 110.0), (50.0, 0.0), (5.0, None), (None, 5.0)], "cur double, base double")
    got = [r[0] for r in df.select(safe_pct("cur", "base")).collect()]
    assert got[0] == 10.0 and got[1] == -100.0 and got[2:] == [None, None, None]


def test_squeeze_score_counts_missing_as_zero(spark):
    df = spark.createDataFrame([(None, 3.0), (5.0, None), (None, None), (12.129293782142703, 1.9445529090198987)], "c double, i double")
    got = [r[0] for r in df.select(squeeze_score("c", "i")).collect()]
    assert got[:3] == [-3.0, 5.0, 0.0]
    assert math.isclose(got[3], 10.184740873122804, rel_tol=1e-12)


def test_round_half_even_and_risk_bands(spark):
    df = spark.createDataFrame([(30.06,), (30.04,), (10.0,), (0.04,), (None,), (-0.04,), (0.25,), (0.35,)], "y double")
    rounded = F.coalesce(round_half_even(F.col("y"), 1), F.lit(0.0))
    rows = df.select(rounded.alias("r"), risk_level(rounded).alias("band")).collect()
    assert [r.band for r in rows[:5]] == ["Critical", "High", "Moderate", "Low", "Low"]
    # -0.04 rounds to 0.0, never -0.0; ties go to the even neighbour on the scaled value
    assert math.copysign(1.0, rows[5].r) == 1.0 and rows[5].r == 0.0
    assert rows[6].r == 0.2 and rows[7].r == 0.4


def test_direction(spark):
    df = spark.createDataFrame([(1.5,), (0.0,), (-2.0,), (None,)], "d double")
    assert [r[0] for r in df.select(direction("d")).collect()] == ["up", "down", "down", None]


def test_first_token_strips_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" X ,Y",), ("",), (None,), ("\tBrand A\t, B",), ("Solo",)], "s string")
    assert [r[0] for r in df.select(first_token("s")).collect()] == ["X", "", None, "Brand A", "Solo"]


def test_strict_dates_and_periods(spark):
    df = spark.createDataFrame(
        [("2024-03-01",), ("2021-12-32",), ("2023-02-29",), ("2024-3-01",), (" 2024-03-01",), ("2024-03",), ("",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(parse_strict_date("s")).collect()]
    assert got == [dt.date(2024, 3, 1)] + [None] * 7
    months = [r[0] for r in df.select(parse_month_period("s")).collect()]
    assert months[0] == dt.date(2024, 3, 1) and months[5] == dt.date(2024, 3, 1)
    assert months[1] is None and months[6] is None and months[7] is None


def test_numbers_keep_nan_apart_from_text(spark):
    df = spark.createDataFrame([("1.5",), ("NaN",), ("n/a",), ("",), (None,), ("ND",)], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got[0] == 1.5 and math.isnan(got[1]) and got[2:] == [None, None, None, None]
    assert [r[0] for r in df.select(nan_to_null(parse_number("s"))).collect()][1] is None


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 29),), (dt.date(2026, 3, 30),), (dt.date(2024, 12, 31),)], "d date")
    rows = df.select(monday_of("d"), month_start("d"), *calendar_parts("d")).collect()
    assert rows[0][0] == dt.date(2026, 3, 23) and rows[1][0] == dt.date(2026, 3, 30)
    assert rows[2][0] == dt.date(2024, 12, 30) and rows[2][1] == dt.date(2024, 12, 1)
    assert tuple(rows[2][2:]) == (2024, 12, 4, "December")


def test_exposure_keywords(spark):
    cats = ["Chocolate biscuits", "CAFÉ", "cafe", "Chocolats", "Made in Spain", None, "Pains de mie", "Céréales"]
    df = spark.createDataFrame([(c,) for c in cats], "category string")
    got = [r[0] for r in df.select(classify_exposure("category")).collect()]
    assert got == ["Cocoa", "Coffee", "Other", "Other", "Wheat", "Other", "Wheat", "Wheat"]


def test_format_period_labels_instants_in_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            format_period(F.timestamp_seconds(F.lit(86399)), "instant").alias("i"),
            format_period(F.lit("2024-03-09").cast("date"), "day").alias("d"),
            format_period(F.lit("2024-03-09").cast("date"), "month").alias("m"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.i, row.d, row.m) == ("1970-01-01T23:59:59Z", "2024-03-09", "2024-03")


def test_known_answers(spark):
    """Hand-checked dashboard figures: momentum, FX change, YoY, squeeze score, month of a week."""
    row = spark.range(1).select(
        safe_pct(F.lit(3827.0), F.lit(3349.0)).alias("m4"),
        safe_pct(F.lit(3827.0), F.lit(2798.0)).alias("m12"),
        round_half_even(safe_pct(F.lit(3827.0), F.lit(3349.0)), 1).alias("m4_shown"),
        round_half_even(safe_pct(F.lit(3827.0), F.lit(2798.0)), 1).alias("m12_shown"),
        safe_pct(F.lit(1.17227), F.lit(1.182395)).alias("fx3"),
        safe_pct(F.lit(5871.0), F.lit(11238.0)).alias("yoy"),
        squeeze_score(F.lit(12.129293782142703), F.lit(1.9445529090198987)).alias("score"),
    ).first()
    assert math.isclose(row.m4, 14.272917288742908, rel_tol=1e-12)
    assert math.isclose(row.m12, 36.77626876340243, rel_tol=1e-12)
    assert (row.m4_shown, row.m12_shown) == (14.3, 36.8)
    assert math.isclose(row.fx3, -0.8563128227030866, rel_tol=1e-12)
    assert math.isclose(row.yoy, -47.757608115323016, rel_tol=1e-12)
    assert math.isclose(row.score, 10.184740873122804, rel_tol=1e-12)

    weeks = spark.createDataFrame(
        [("CC=F", dt.date(2026, 3, 23), 3200.0), ("CC=F", dt.date(2026, 3, 30), 3245.0), ("CC=F", dt.date(2026, 4, 6), 3300.0)],
        "ticker string, date date, price_usd double",
    )
    months = {r.date: r.price_usd for r in monthly_last(weeks, ["price_usd"], ["ticker"]).collect()}
    # the week of Monday 30 March ends in April but belongs to March
    assert months == {dt.date(2026, 3, 1): 3245.0, dt.date(2026, 4, 1): 3300.0}


def test_only_decimal_text_and_nan_are_numbers(spark):
    texts = ["1.08", " -2 ", "3e2", ".5", "1.08d", "1.08F", "0x1p3", "inf", "Infinity", "nan", "n/a", "", None, "NaN"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(core.parse_number("t")).collect()]
    assert got[:4] == [1.08, -2.0, 300.0, 0.5] and got[4:13] == [None] * 9 and got[13] != got[13]
