"""What changed between two full extracts of a table, so that only this has to be delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED = "added", "removed"
COPIES_PER_PIECE = 10_000


def row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every different row of either extract, with the times it was ``n_old`` and is ``n_new``.

    Rows are the same if all columns are; NULL equals NULL. Copies are counted before the shuffle.
    """
    both = old.withColumns({"n_old": F.lit(1), "n_new": F.lit(0)}).unionByName(new.withColumns({"n_old": F.lit(0), "n_new": F.lit(1)}))
    return both.groupBy(*new.columns).agg(F.sum("n_old").alias("n_old"), F.sum("n_new").alias("n_new"))


def store_changes(old: DataFrame, new: DataFrame, path: str) -> tuple[int, int, int]:
    """Store the rows that were added or removed at ``path``; returns how many, and how many stayed the same.

    A row found more often than before is added as often as it is in surplus, and the other way
    round; the column ``change`` tells which. A changed row is one removed and one added.
    """
    more = F.col("n_new") - F.col("n_old")
    counts = row_counts(old, new)
    changed = counts.where("n_old != n_new").withColumns({"change": F.when(more > 0, ADDED).otherwise(REMOVED), "times": F.abs(more)})
    # a large group of copies is dealt out in pieces before it is written row by row
    pieces = changed.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("times") - 1) / COPIES_PER_PIECE)))).repartition(F.xxhash64(*new.columns), "piece")
    left = F.least(F.col("times") - F.col("piece") * COPIES_PER_PIECE, F.lit(COPIES_PER_PIECE)).cast("int")
    pieces.withColumn("copy", F.explode(F.array_repeat(F.lit(0), left))).select("change", *new.columns).write.parquet(path)
    stored = old.sparkSession.read.parquet(path)
    added, removed = stored.agg(F.count_if(F.col("change") == ADDED), F.count_if(F.col("change") == REMOVED)).first()
    return added, removed, new.count() - added
