"""Squeeze scores as they stood at past instants, so that alerts can be judged without hindsight.

All instants are rebuilt in one plan. Each raw row is known from the first instant after its arrival. Rows are reduced per
series, period and that first instant; only what is left is repeated for the later instants, where the latest
version known by then wins. From there on, the usual facts and marts run with the instant as one more key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.defaults import CONTINUOUS_KIND
from squeezelab.functions import monday_of
from squeezelab.operators import ingest, marts
from squeezelab.operators.insights import latest_squeeze

VINTAGE = "vintage"


def _first_known(arrived: str, vintages: Sequence[str]) -> Column:
    """Number of the first vintage that knows a row: how many of them, in order, are not after its arrival."""
    instants = [F.lit(f"{v} UTC").cast("timestamp") for v in vintages]
    return sum(((F.col(arrived) >= v).cast("int") for v in instants), F.lit(0))


def _known(rows: DataFrame, keys: Sequence[str], version: Sequence[str], arrived: str, vintages: Sequence[str]) -> DataFrame:
    """The last `version` (a struct of these columns) of each key that every vintage knows."""
    since = rows.withColumn("_since", _first_known(arrived, vintages)).where(F.col("_since") < len(vintages))
    reduced = since.groupBy(*keys, "_since").agg(F.max(F.struct(*version)).alias("_version"))
    each = reduced.withColumn(VINTAGE, F.explode(F.sequence("_since", F.lit(len(vintages) - 1))))
    return each.groupBy(VINTAGE, *keys).agg(F.max("_version").alias("_version")).select(VINTAGE, *keys, "_version.*")


def weekly_close_by_vintage(bars: DataFrame, instruments: DataFrame, vintages: Sequence[str]) -> DataFrame:
    """`ingest.clean_weekly_close` as each vintage knew it."""
    valid = ingest.bar_fields(bars).where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
    weeks = valid.withColumn("date", monday_of("bar_date"))
    known = _known(weeks, ["ticker", "date"], ["bar_date", "received_at", "close"], "received_at", vintages)
    price = F.try_divide(F.col("close"), F.col("price_divisor").cast("double")).alias("price_usd")
    return known.join(instruments.select("ticker", "underlying", "kind", "price_divisor"), "ticker").select(
        VINTAGE, "ticker", "underlying", "kind", "date", price
    )


def cpi_by_vintage(releases: DataFrame, series: DataFrame, vintages: Sequence[str]) -> DataFrame:
    """`ingest.clean_cpi_observations` as each vintage knew it."""
    valid = ingest.cpi_observation_fields(releases).where(F.col("date").isNotNull() & F.col("value_ok"))
    known = _known(valid, ["idbank", "date"], ["released_at", "value"], "released_at", vintages)
    return known.join(series.select("idbank", "category"), "idbank").select(
        VINTAGE, "idbank", "category", "date", F.col("value").alias("cpi_index")
    )


def squeeze_backtest(
    bars: DataFrame,
    instruments: DataFrame,
    releases: DataFrame,
    series: DataFrame,
    links: DataFrame,
    fx: DataFrame,
    final: DataFrame,
    vintages: Sequence[str],
) -> DataFrame:
    """The latest squeeze scores as known at each of `vintages`, next to what the same month scores today.

    `vintages` are UTC instants as text ('yyyy-MM-dd HH:mm:ss'), in any order. Bars and releases count if they had arrived
    before; the other inputs count in full. `fx` is the monthly rate fact and `final` the pressure mart of today.
    Columns: vintage (its UTC date), idbank, commodity, date, cost_squeeze_score, final_score.
    """
    vintages = sorted(vintages)
    continuous = instruments.where(F.col("kind") == CONTINUOUS_KIND)
    followed = bars.join(continuous.select("ticker"), "ticker", "left_semi")
    facts = marts.fact_commodities(weekly_close_by_vintage(followed, continuous, vintages), keep=("kind",), by=(VINTAGE,))
    inflation = marts.fact_inflation(cpi_by_vintage(releases, series, vintages), by=(VINTAGE,))
    scores = latest_squeeze(marts.category_pressure(inflation, facts, fx, links, by=(VINTAGE,)), by=(VINTAGE,))
    today = final.select("date", "idbank", "commodity", F.col("cost_squeeze_score").alias("final_score"))
    days = F.array(*(F.lit(v[:10]).cast("date") for v in vintages))
    return scores.join(today, ["date", "idbank", "commodity"], "left").select(
        F.get(days, F.col(VINTAGE)).alias(VINTAGE), "idbank", "commodity", "date", "cost_squeeze_score", "final_score"
    )
