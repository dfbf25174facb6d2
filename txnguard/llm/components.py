"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with the smallest node it reaches.

    Returns ``node`` and ``root``, one row per node that has an edge to another. Each
    step joins edges with one row per node, so a node with very many neighbours can be
    split over tasks. The number of steps grows with the logarithm of the longest path.
    """
    now, before = stored(edges.where("a <> b").select("a", "b").distinct(), "components"), None
    while True:
        # Each node links its larger neighbours to its smallest one.
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Each node links itself and its smaller neighbours to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
