"""One price index per commodity from its futures contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.operators.timeseries import series_window
from squeezelab.sources.sinks import stage


def roll_adjusted_index(clean_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily price index of each underlying, free of the jumps between one contract and the next.

    The front contract of a day is the priced one that is due first (ties: the smallest ticker). The index starts at 100
    and moves each day by what the front contract gained on its own last price, so that a change of contract alone
    never moves it. A contract without an earlier price leaves the index where it was. Only contracts of kind 'future'
    with a month count, on days with a price above 0.
    Columns: underlying, bar_date, ticker and price_usd of the front contract, price_index.

    Contracts are numbered in the order they are due. The front one of a day is then the least number, which each task finds
    without sorting its bars, and only contracts that are in front some day are put in order for their earlier prices.
    """
    due = instruments.where((F.col("kind") == "future") & F.col("contract_month").isNotNull())
    turns = stage(due.orderBy("contract_month", "ticker").select("ticker", F.monotonically_increasing_id().alias("turn")))
    futures = clean_bars.where((F.col("kind") == "future") & (F.col("price_usd") > 0))
    priced = futures.join(turns, "ticker").select("underlying", "bar_date", "ticker", "price_usd", "turn")
    first = priced.groupBy("underlying", "bar_date").agg(F.min("turn").alias("turn")).select("turn", "bar_date")
    gain = F.col("price_usd") / F.lag("price_usd").over(series_window(["turn"], "bar_date"))
    front = (
        priced.join(first.select("turn").distinct(), "turn")
        .withColumn("gain", F.coalesce(gain, F.lit(1.0)))
        .join(first, ["turn", "bar_date"])
    )
    days = series_window(["underlying"], "bar_date")
    gain = F.when(F.row_number().over(days) == 1, 1.0).otherwise(F.col("gain"))
    moved = front.withColumn("gain", gain)
    index = F.product("gain").over(days.rowsBetween(Window.unboundedPreceding, 0)) * 100.0
    return moved.select("underlying", "bar_date", "ticker", "price_usd", index.alias("price_index"))
