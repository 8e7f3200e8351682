"""What dearer commodities mean for the consumer basket and for the brands on the shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.operators.insights import exposure_yoy
from squeezelab.operators.timeseries import series_window


def current_weights(weights: DataFrame) -> DataFrame:
    """Basket weights with the years they hold for: from `weight_year` until the year before `_until` (null: open).

    Weights that are missing or not above 0 do not count. Of several for one country, category and year, the last
    published one holds, ties the largest. A year without a new weight keeps the one before.
    """
    usable = weights.where((F.col("weight") > 0) & ~F.isnan("weight"))
    newest = usable.groupBy("country", "category", "weight_year").agg(
        F.max(F.struct("published_on", "weight")).getField("weight").alias("weight")
    )
    return newest.withColumn("_until", F.lead("weight_year").over(series_window(["country", "category"], "weight_year")))


def basket_cost_pressure(months: DataFrame, links: DataFrame, weights: DataFrame) -> DataFrame:
    """Change of raw-material cost per country, CPI category and month, weighted by the consumer basket.

    `months` holds the commodity months of `marts.commodity_months`. A category's cost change is the mean of its linked
    commodities' YoY changes. weight_pct is its share of the country's categories that have a cost and a weight in that month.
    contribution_pct is what it adds to the country's weighted cost change.
    """
    costs = (
        links.select("category", "underlying")
        .distinct()
        .join(months.where(F.col("yoy_change_pct").isNotNull()), "underlying")
        .groupBy("category", "date")
        .agg(F.avg("yoy_change_pct").alias("input_cost_yoy_pct"))
    )
    year = F.year("date")
    held = costs.join(current_weights(weights), "category").where(
        (year >= F.col("weight_year")) & (F.col("_until").isNull() | (year < F.col("_until")))
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("country", "date")) * 100.0
    return held.withColumn("weight_pct", share).select(
        "country",
        "category",
        "date",
        "input_cost_yoy_pct",
        "weight_pct",
        (F.col("weight_pct") * F.col("input_cost_yoy_pct") / 100.0).alias("contribution_pct"),
    )


def brand_cost_exposure(dim_product: DataFrame, latest_yoy: DataFrame, other: str = "Other") -> DataFrame:
    """Per brand (in lower case), its products, those that hang on a commodity, and their mean cost change.

    A product's cost change is the rounded latest YoY change of its commodity, as in the risk table, and 0 without one. Products
    are counted by brand and commodity first, so a large brand is no hot key and only counts meet the prices.
    """
    exposure = F.col("primary_commodity_exposure").alias("commodity")
    counts = dim_product.groupBy(F.lower("brand").alias("brand"), exposure).agg(F.count(F.lit(1)).alias("n"))
    priced = counts.join(exposure_yoy(latest_yoy), "commodity", "left")
    cost = F.when(F.col("commodity") == other, 0.0).otherwise(F.coalesce("commodity_yoy_pct", F.lit(0.0)))
    return priced.groupBy("brand").agg(
        F.sum("n").alias("product_count"),
        F.sum(F.when(F.col("commodity") != other, F.col("n")).otherwise(0)).alias("exposed_count"),
        (F.sum(cost * F.col("n")) / F.sum("n")).alias("cost_yoy_pct"),
    )
