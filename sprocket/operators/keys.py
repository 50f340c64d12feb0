"""Dense, reproducible surrogate keys without moving all rows to one task.

A global ``row_number()`` over an unpartitioned window funnels every row
through a single task. Instead the rows are written once with a number of
their own, range-partitioned on the sort key and that number, and sorted
within each partition. The number parts rows that are otherwise the same, so
a large group of copies spreads over several ranges.

Every row then gets an id holding its partition index and its position in
that partition, and the rows are written again, which fixes the ids (range
boundaries are sampled and could move between evaluations) and cuts the
lineage. Each partition's row count is a table with one row per partition --
bounded by the partition count, so it is safe to broadcast -- whose running
sum gives every partition its offset. A row's key is the offset of its
partition plus its position, plus one.

Both tables are in the session's checkpoint folder; the first is removed once the
second is complete, and the second at the end of a ``temporary_key_tables`` block. Reading the written table back also gives the planner its true size, so a later join can broadcast a
small dimension and shuffle a large one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.session import require_checkpoint_dir
from sprocket.sinks.files import remove_own

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_key_tables", default=None)


@contextmanager
def temporary_key_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the key tables that are written inside the block at its end; store what reads them before that."""
    paths: list[str] = []
    outer = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in paths:
            remove_own(spark, path)


def assign_surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``1..N`` in ``order_by`` order, with no gaps and no repeats.

    ``order_by`` must order every pair of distinguishable rows; rows tied on
    it must be identical apart from the key, so which copy gets which number
    does not change the result. The same input gives the same numbering for
    any partitioning. The key is the first output column.
    """
    spark = df.sparkSession
    number, row_id = "__number", "__row_id"
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/keys-{name}-{uuid.uuid4().hex}"
    if (temporary := _temporary.get()) is not None:
        temporary.append(path)
    df.withColumn(number, F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows, order = spark.read.parquet(f"{path}/rows"), [*order_by, F.col(number)]
    # Without an explicit count, adaptive execution may merge adjacent
    # ranges of a small input; merged ranges keep their order.
    ranged = rows.repartitionByRange(num_partitions, *order) if num_partitions else rows.repartitionByRange(*order)
    (
        ranged.sortWithinPartitions(*order)
        .withColumn(row_id, F.monotonically_increasing_id())
        .drop(number)
        .write.parquet(f"{path}/ordered")
    )
    remove_own(spark, f"{path}/rows")
    placed = spark.read.parquet(f"{path}/ordered").withColumn("__part", F.shiftright(row_id, _POSITION_BITS))
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    position = F.col(row_id).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    key = (F.col("__offset") + position + F.lit(1)).cast("bigint").alias(name)
    return placed.join(F.broadcast(offsets), "__part").select(key, *[F.col(c) for c in df.columns])
