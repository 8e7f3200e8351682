"""Dimension, fact and mart builders: the star schema behind every report.

    clean bars ─► weekly close ─► fact_commodities ─┬─► mart_momentum
    clean CPI ──────────────────► fact_inflation ───┼─► mart_category_pressure ◄── category links
    clean FX ───► monthly mean ─► fact_fx ──────────┘
    clean CPI + weekly close ───► dim_date          clean products ─► dim_product

Each builder is a pure DataFrame function. The three facts each use one window specification, so
each is one exchange on the series key plus one sort. The pressure mart reduces commodity weeks to
months (one row per underlying and month) before it joins, so its joins take the inflation fact on
one side and month-grain frames on the other. The commodity months are written first, so that Spark knows
their size and need not shuffle the inflation rows, which grow with the number of CPI series, while
they are few; the bridge and the FX months are small scans or aggregates that Spark sizes itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.defaults import (
    BASE_CURRENCY,
    CONTINUOUS_KIND,
    EXPOSURE_RULES,
    MOMENTUM_HORIZONS,
    MOMENTUM_WEEKS,
    MONTHS_PER_YEAR,
    OTHER_EXPOSURE,
    ROLLING_WEEKS,
    WEEKS_PER_YEAR,
)
from squeezelab.functions import calendar_parts, safe_pct, squeeze_score
from squeezelab.operators.timeseries import (
    monthly_last,
    monthly_mean,
    newest_rows,
    pct_change,
    rolling_mean,
    series_window,
)
from squeezelab.sources.sinks import stage

FACT_COMMODITY_COLUMNS = (
    "date", "ticker", "underlying", "price_usd", "wow_change_pct", "yoy_change_pct", "rolling_13w_avg",
)
FACT_INFLATION_COLUMNS = ("date", "idbank", "category", "cpi_index", "yoy_inflation_pct", "mom_change_pct")
FACT_FX_COLUMNS = ("currency", "date", "fx_rate", "yoy_change_pct")
PRESSURE_COLUMNS = (
    "date", "idbank", "inflation_category", "cpi_index", "yoy_inflation_pct", "commodity",
    "commodity_price_usd", "commodity_yoy_pct", "fx_eur_usd", "fx_yoy_pct", "cost_squeeze_score",
)
MOMENTUM_COLUMNS = (
    "date", "ticker", "price_usd", "wow_change_pct", "rolling_13w_avg", "change_4w_pct", "change_12w_pct",
)

# ------------------------------------------------------------------ facts


def fact_commodities(weekly: DataFrame, keep: Sequence[str] = (), by: Sequence[str] = ()) -> DataFrame:
    """Weekly price fact per contract: week-over-week %, year-over-year % (52 rows) and 13-week mean.

    Offsets count rows, not calendar weeks: a missing week shifts the base. Columns as
    FACT_COMMODITY_COLUMNS plus any input columns named in `keep` (e.g. kind). Columns `by` are further keys of a series.
    """
    keys = [*by, "ticker"]
    return weekly.select(
        *by,
        "date",
        "ticker",
        "underlying",
        "price_usd",
        pct_change("price_usd", 1, keys).alias("wow_change_pct"),
        pct_change("price_usd", WEEKS_PER_YEAR, keys).alias("yoy_change_pct"),
        rolling_mean("price_usd", ROLLING_WEEKS, keys).alias("rolling_13w_avg"),
        *keep,
    )


def fact_inflation(cpi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly CPI fact per series: YoY % (12 rows earlier) and month-over-month %.

    Null index rows stay in the series and give null changes; a missing month shifts the base.
    """
    keys = [*by, "idbank"]
    return cpi.select(
        *by,
        "date",
        "idbank",
        "category",
        "cpi_index",
        pct_change("cpi_index", MONTHS_PER_YEAR, keys).alias("yoy_inflation_pct"),
        pct_change("cpi_index", 1, keys).alias("mom_change_pct"),
    )


def fact_fx(clean_fx: DataFrame) -> DataFrame:
    """Monthly mean rate per currency (partial months count) and its YoY % over 12 month rows."""
    monthly = monthly_mean(clean_fx, "rate", ["currency"], name="fx_rate")
    return monthly.select(
        "currency",
        "date",
        "fx_rate",
        pct_change("fx_rate", MONTHS_PER_YEAR, ["currency"]).alias("yoy_change_pct"),
    )


# ------------------------------------------------------------------ marts


def continuous_series(facts: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """Rows of continuous contracts: by the `kind` column if present, else by instruments."""
    if "kind" in facts.columns:
        return facts.where(F.col("kind") == CONTINUOUS_KIND)
    if instruments is None:
        raise ValueError("facts carry no `kind` column: pass instruments to find continuous series")
    cont = instruments.where(F.col("kind") == CONTINUOUS_KIND).select("ticker")
    return facts.join(cont, "ticker", "left_semi")


def commodity_months(facts: DataFrame, instruments: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Continuous weekly facts reduced to (underlying, month): price and YoY of the month's last week.

    A week belongs to the month of its Monday; the last week's values are kept even when null.
    """
    cont = continuous_series(facts, instruments)
    return monthly_last(cont, ["price_usd", "yoy_change_pct"], [*by, "underlying"])


def category_pressure(
    inflation: DataFrame,
    facts: DataFrame,
    fx: DataFrame,
    links: DataFrame,
    instruments: DataFrame | None = None,
    currency: str = BASE_CURRENCY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Monthly cost squeeze score per CPI series and linked commodity.

    Each inflation row fans out to every underlying linked to its category (unlinked categories
    vanish), keeps the pairs whose commodity month has a price, and picks up the base-currency FX
    month when there is one. cost_squeeze_score = commodity YoY - CPI YoY, each null counted as 0,
    so the first year of a commodity scores minus the CPI YoY. Columns `by`, which both facts have, are further keys.

    The commodity months (one row per underlying and month) are written first, so that Spark knows their
    size and broadcasts them by its own threshold.
    """
    months = commodity_months(facts, instruments, by).where(F.col("price_usd").isNotNull()).select(
        *by,
        F.col("underlying").alias("commodity"),
        "date",
        F.col("price_usd").alias("commodity_price_usd"),
        F.col("yoy_change_pct").alias("commodity_yoy_pct"),
    )
    months = stage(months)
    pairs = links.select(
        F.col("category").alias("inflation_category"), F.col("underlying").alias("commodity")
    ).distinct()
    infl = inflation.select(
        *by,
        "date",
        "idbank",
        F.col("category").alias("inflation_category"),
        "cpi_index",
        "yoy_inflation_pct",
    )
    fx_month = fx.where(F.col("currency") == currency).select(
        "date", F.col("fx_rate").alias("fx_eur_usd"), F.col("yoy_change_pct").alias("fx_yoy_pct")
    )
    joined = (
        infl.join(pairs, "inflation_category", "inner")
        .join(months, [*by, "commodity", "date"], "inner")
        .join(fx_month, "date", "left")
    )
    return joined.select(
        *by,
        *[c for c in PRESSURE_COLUMNS if c != "cost_squeeze_score"],
        squeeze_score("commodity_yoy_pct", "yoy_inflation_pct").alias("cost_squeeze_score"),
    )


def momentum(facts: DataFrame, weeks: int = MOMENTUM_WEEKS, horizons: Sequence[int] = MOMENTUM_HORIZONS) -> DataFrame:
    """Each contract's newest `weeks` rows with 4- and 12-row % change computed inside that slice.

    The slice is taken first, so only the newest 12 rows can have a 4-week change and the newest 4
    a 12-week change. Both steps share one descending window: one exchange, one sort.
    """
    sliced = newest_rows(facts, ["ticker"], weeks)
    w_desc = series_window(["ticker"], descending=True)
    changes = [
        safe_pct(F.col("price_usd"), F.lead("price_usd", h).over(w_desc)).alias(f"change_{h}w_pct")
        for h in horizons
    ]
    return sliced.select("date", "ticker", "price_usd", "wow_change_pct", "rolling_13w_avg", *changes)


# ------------------------------------------------------------------ dimensions


def dim_date(cpi: DataFrame, weekly: DataFrame) -> DataFrame:
    """Calendar of every observed CPI month and price week (FX dates excluded, gaps not filled)."""
    dates = cpi.select("date").union(weekly.select("date")).distinct()
    return dates.select("date", *calendar_parts("date"))


def classify_exposure(category: str = "category", rules=EXPOSURE_RULES, default: str = OTHER_EXPOSURE):
    """Exposure label from a category: first rule with a keyword inside the lower-cased text."""
    lowered = F.lower(F.col(category))
    expr = None
    for label, keywords in rules:
        cond = None
        for k in keywords:
            hit = lowered.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def dim_product(products: DataFrame, rules=EXPOSURE_RULES, default: str = OTHER_EXPOSURE) -> DataFrame:
    """Products with a non-null product_id plus their primary commodity exposure."""
    return products.where(F.col("product_id").isNotNull()).withColumn(
        "primary_commodity_exposure", classify_exposure("category", rules, default)
    )
