"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squeezelab.sources.sinks import stage


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns `node`, `component`.

    `edges` has the id columns `a` and `b`, in any order and with repeats. Ids without a link to
    another id are not in the result. Each round points the neighbours of every id at the smallest
    id among them, first the larger neighbours and then the smaller, until every component is a star
    around its smallest id. That takes a few rounds even for long chains. A round moves one row per
    link, never a whole neighbourhood, so an id with very many links is no bottleneck. Rounds are
    written to the shared work folder, so a lost executor repeats one round at most.
    """
    links = stage(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stage(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
