"""Scalar Column helpers shared by the ingest, mart and report operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from squeezelab.defaults import RISK_BANDS, RISK_FLOOR_LABEL

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates


def parse_strict_date(text: ColumnOrName) -> Column:
    """A `yyyy-MM-dd` calendar date, or null when the text is not exactly that (day 32, 2023-02-29)."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def parse_month_period(text: ColumnOrName) -> Column:
    """First day of the month written as `yyyy-MM` or `yyyy-MM-dd`; null when unparseable."""
    t = _col(text)
    parsed = F.coalesce(F.try_to_date(t, "yyyy-MM"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.trunc(parsed, "month")


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a DATE (a DATE again: `trunc`, not the zone-aware `date_trunc`)."""
    return F.trunc(_col(d), "month")


def monday_of(d: ColumnOrName) -> Column:
    """The Monday on or before a DATE; weeks run Monday to Sunday."""
    return F.trunc(_col(d), "week")


def month_number(d: ColumnOrName) -> Column:
    """Months counted through all years: neighbouring months differ by 1."""
    return F.year(_col(d)) * 12 + F.month(_col(d))


def format_day(d: ColumnOrName) -> Column:
    """`yyyy-MM-dd` label of a DATE."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def format_period(d: ColumnOrName, grain: str = "day") -> Column:
    """Text label of a DATE or TIMESTAMP at a grain: 'day' (yyyy-MM-dd), 'month' (yyyy-MM) or
    'instant' (ISO-8601 UTC time ending in Z).

    An instant is shifted from the session time zone to UTC before it is formatted, so its label
    is the same in any session time zone.
    """
    c = _col(d)
    if grain == "day":
        return F.date_format(c, "yyyy-MM-dd")
    if grain == "month":
        return F.date_format(c, "yyyy-MM")
    if grain == "instant":
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    raise ValueError(f"unknown grain {grain!r}: use 'day', 'month' or 'instant'")


def calendar_parts(d: ColumnOrName) -> list[Column]:
    """year, month, quarter (BIGINT) and the full English month name of a DATE."""
    c = _col(d)
    return [
        F.year(c).cast("bigint").alias("year"),
        F.month(c).cast("bigint").alias("month"),
        F.quarter(c).cast("bigint").alias("quarter"),
        F.date_format(c, "MMMM").alias("month_name"),
    ]


# ---------------------------------------------------------------- numbers


def parse_number(text: ColumnOrName) -> Column:
    """Decimal text to DOUBLE, and the text 'NaN' to NaN; any other text gives null.

    A bare cast would also take type suffixes, hexadecimal numbers, infinities and other spellings of NaN.
    """
    c = F.btrim(_col(text).cast("string"))
    return F.when(c.rlike(r"^(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"), c.try_cast("double"))


def nan_to_null(x: ColumnOrName) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def safe_pct(current: ColumnOrName, base: ColumnOrName) -> Column:
    """(current - base) / base * 100, in that order; null when either side is null or base is 0."""
    cur, b = _col(current), _col(base)
    return F.try_divide(cur - b, b) * F.lit(100.0)


def squeeze_score(cost_yoy: ColumnOrName, cpi_yoy: ColumnOrName) -> Column:
    """Commodity YoY minus CPI YoY, each missing value counted as 0, so never null."""
    return F.coalesce(_col(cost_yoy), F.lit(0.0)) - F.coalesce(_col(cpi_yoy), F.lit(0.0))


def round_half_even(x: ColumnOrName, digits: int) -> Column:
    """Round to `digits` decimals, ties to even on the scaled binary value; -0.0 comes out as 0.0."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def as_text(x: ColumnOrName) -> Column:
    """A number as text, in Spark's shortest round-trip rendering."""
    return _col(x).cast("string")


# ---------------------------------------------------------------- labels


def risk_level(yoy: ColumnOrName, bands: Sequence[tuple[float, str]] = RISK_BANDS) -> Column:
    """Band label of a YoY %: the first band whose threshold the value strictly exceeds."""
    c = _col(yoy)
    expr = None
    for threshold, label in bands:
        cond = c > F.lit(float(threshold))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(RISK_FLOOR_LABEL) if expr is not None else F.lit(RISK_FLOOR_LABEL)


def direction(delta: ColumnOrName) -> Column:
    """'up' for a positive change, 'down' for zero or negative, null for null."""
    c = _col(delta)
    return F.when(c > 0, "up").when(c <= 0, "down")


def first_token(text: ColumnOrName, sep: str = ",") -> Column:
    """Text before the first separator with leading and trailing white space (spaces, tabs) removed."""
    head = F.substring_index(_col(text), sep, 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")
