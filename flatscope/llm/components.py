"""Connected components of links between ids, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links`` (``a``, ``b``).

    Each round ties the neighbours of an id to the smallest of them, first the
    larger ones and then the smaller ones, until every id is tied to its
    component's smallest id only. The number of rounds grows with the logarithm
    of the longest chain. Each round is written, so no lineage builds up.
    """
    def tie(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges if not larger else edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.where("b > a") if larger else both
        tied = moved.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            tied = tied.union(least.select("a", F.col("m").alias("b")))
        return tied.where("a <> b").distinct()

    edges = stored(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components")
    state = None
    while True:
        edges = stored(spark, tie(tie(edges, larger=True), larger=False), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
