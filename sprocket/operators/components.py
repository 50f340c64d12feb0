"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.session import require_checkpoint_dir


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``a``-``b`` edges but the smallest ones.

    Large-star and small-star steps alternate until every node points to the smallest of
    its component. Each step is a minimum for each node, taken before the shuffle, and a
    join, which may split nodes with very many edges. Each round is checkpointed.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    require_checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (seen := mark(now)) != before:
        before = seen
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = moved.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
