"""Column-level helpers: date parsing, safe percentages, scores, bands and text cleanup.

Every helper returns a `pyspark.sql.Column` built from built-in functions, so it stays inside
whole-stage code generation and works in ANSI mode and in any session time zone.
"""

from squeezelab.functions.core import (
    as_text,
    calendar_parts,
    direction,
    first_token,
    format_day,
    format_period,
    month_number,
    month_start,
    monday_of,
    nan_to_null,
    parse_month_period,
    parse_strict_date,
    parse_number,
    risk_level,
    round_half_even,
    safe_pct,
    squeeze_score,
)

__all__ = [
    "as_text",
    "calendar_parts",
    "direction",
    "first_token",
    "format_day",
    "format_period",
    "month_number",
    "month_start",
    "monday_of",
    "nan_to_null",
    "parse_month_period",
    "parse_strict_date",
    "parse_number",
    "risk_level",
    "round_half_even",
    "safe_pct",
    "squeeze_score",
]
