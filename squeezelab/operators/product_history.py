"""The past of the product catalogue: which values each product had, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.operators.ingest import parse_product_doc
from squeezelab.operators.marts import classify_exposure
from squeezelab.operators.timeseries import series_window

VALUES = ("product_id", "product_name", "brand", "category", "nutriscore", "origin_country", "primary_commodity_exposure")


def product_history(docs: DataFrame) -> DataFrame:
    """One row per product and longest period in which its values in the product dimension stayed the same.

    Takes every version in the catalogue dump. Repeated rows and several versions of one instant are reduced before
    the shuffle, as in the clean products: the largest document counts. A version that the product dimension would leave out
    ends the product's period and starts none. Columns: code, valid_from, valid_to (null while valid) and `VALUES`.
    """
    versions = docs.groupBy("code", "last_modified").agg(F.max(F.struct("doc", "popularity_key")).alias("v"))
    versions = versions.select("code", "last_modified", "v.doc", "v.popularity_key")
    shown = parse_product_doc(versions, keep=("last_modified",), complete=False)
    listed = F.col("product_id").isNotNull() & F.col("product_name").isNotNull() & F.col("brand").isNotNull()
    valued = shown.withColumn("primary_commodity_exposure", classify_exposure("category"))
    state = valued.select("code", "last_modified", F.when(listed, F.struct(*VALUES)).alias("_state"))
    in_order = series_window(["code"], "last_modified")
    first = F.row_number().over(in_order) == 1
    changes = state.withColumn("_new", first | ~F.col("_state").eqNullSafe(F.lag("_state").over(in_order))).where("_new")
    periods = changes.withColumn("valid_to", F.lead("last_modified").over(in_order))
    return periods.where(F.col("_state").isNotNull()).select("code", F.col("last_modified").alias("valid_from"), "valid_to", "_state.*")
