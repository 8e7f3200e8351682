"""Commodity price shocks and what shelf prices did with them, over the points of `insights.pass_through_points`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.defaults import SHOCK_YOY_PCT
from squeezelab.functions import month_number
from squeezelab.operators.timeseries import series_window


def shock_episodes(points: DataFrame, above: float = SHOCK_YOY_PCT) -> DataFrame:
    """Longest runs of calendar months in which a commodity stood more than `above` % over the year before.

    One row per run and (idbank, commodity). Within a run, the number of the month grows as fast as that of the row, so
    their difference names the run. absorbed_pct is the share of the cost increase that shelf prices did not follow:
    above 100 when they fell, below 0 when they rose faster than costs.
    """
    keys = ["idbank", "commodity"]
    hot = points.where(F.col("commodity_yoy_pct") > above)
    run = month_number("date") - F.row_number().over(series_window(keys))
    episodes = hot.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_months"),
        F.max("commodity_yoy_pct").alias("peak_yoy_pct"),
        F.avg("commodity_yoy_pct").alias("commodity_mean_pct"),
        F.avg("yoy_inflation_pct").alias("cpi_mean_pct"),
    )
    absorbed = (F.col("commodity_mean_pct") - F.col("cpi_mean_pct")) / F.col("commodity_mean_pct") * 100.0
    return episodes.drop("_run").withColumn("absorbed_pct", absorbed)


def category_vulnerability(points: DataFrame) -> DataFrame:
    """CPI categories ranked by the mean squeeze of their points: how far costs rose beyond shelf prices, relief as 0.

    The ranks come from one task, which gets one row per category.
    """
    squeeze = F.greatest(F.col("commodity_yoy_pct") - F.col("yoy_inflation_pct"), F.lit(0.0))
    means = points.groupBy("inflation_category").agg(
        F.count(F.lit(1)).alias("n_points"),
        (F.avg((squeeze > 0).cast("double")) * 100.0).alias("squeezed_pct"),
        F.avg(squeeze).alias("mean_squeeze_pct"),
    )
    order = Window.orderBy(F.col("mean_squeeze_pct").desc(), "inflation_category")
    return means.withColumn("vulnerability_rank", F.row_number().over(order).cast("long"))
