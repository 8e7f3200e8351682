"""Weekly closing prices maintained from the bar feed read as a stream.

The feed is a streaming DataFrame of raw bars (for example a file stream over the landing folder
the feed drops its files into). Each micro-batch parses and validates its bars like the batch
ingest and updates a streaming aggregation keyed by (ticker, week): the week's winning bar is the
largest (bar_date, received_at, close), i.e. the latest bar day of the week in its latest
correction. The aggregation state lives in the checkpoint, so a late bar or a corrected re-send
updates the week it belongs to, and a restart resumes from the last committed micro-batch.

Output goes through `foreachBatch` in update mode: every micro-batch takes the weeks it changed,
joins them with the instrument catalogue (a batch join on those few rows, never on the raw bars,
so a large catalogue or a hot ticker never makes a micro-batch shuffle its raw rows) and writes
them to its own `batch_id=<n>` folder, overwriting that folder if the batch is replayed after a
stop, so the sink is exactly-once. `read_weekly_close` takes each week's row from its latest batch.
Bars of tickers missing from the catalogue keep a state row but are never written.

There is no watermark: bars may arrive weeks late and every correction must still land, so the
state holds one small row per (ticker, week) ever seen, spread over the state store partitions by
key. Bounding it with a watermark on the bar week would drop bars later than the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squeezelab.functions import monday_of
from squeezelab.operators.ingest import bar_fields

WEEKLY_COLUMNS = ("ticker", "underlying", "kind", "date", "price_usd")


def weekly_best_bars(bars: DataFrame) -> DataFrame:
    """Streaming (or batch) aggregation of raw bars to the winning bar per (ticker, week).

    Columns: ticker, date (the week's Monday), close (of the latest bar day, latest correction).
    """
    valid = bar_fields(bars).where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
    weeks = valid.groupBy("ticker", monday_of("bar_date").alias("date")).agg(
        F.max(F.struct("bar_date", "received_at", "close")).alias("_best")
    )
    return weeks.select("ticker", "date", F.col("_best.close").alias("close"))


def priced_weeks(weeks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Winning weekly bars with their catalogue fields and USD price; unknown tickers drop out."""
    known = instruments.select("ticker", "underlying", "kind", "price_divisor")
    return weeks.join(known, "ticker", "inner").select(
        "ticker",
        "underlying",
        "kind",
        "date",
        F.try_divide(F.col("close"), F.col("price_divisor").cast("double")).alias("price_usd"),
    )


def weekly_close_updates(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Batch form of the stream's output: the current close per (ticker, week) of `bars`."""
    return priced_weeks(weekly_best_bars(bars), instruments)


def start_weekly_close(
    bars_stream: DataFrame,
    instruments: DataFrame,
    checkpoint_dir: str,
    updates_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; with `available_now` it processes what has landed and then stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        priced_weeks(batch, instruments).write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}")

    writer = (
        weekly_best_bars(bars_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_weekly_close(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The current weekly closes: per (ticker, date), the row written by the latest micro-batch."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("ticker", "date").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in ("underlying", "kind", "price_usd")]
    )
    return latest.select(*WEEKLY_COLUMNS)


def run_weekly_close(
    spark: SparkSession,
    bars_stream: DataFrame,
    instruments: DataFrame,
    checkpoint_dir: str,
    updates_dir: str,
) -> DataFrame:
    """Process every bar that has landed (resuming from the checkpoint) and return the weekly closes."""
    query = start_weekly_close(bars_stream, instruments, checkpoint_dir, updates_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_weekly_close(spark, updates_dir)
