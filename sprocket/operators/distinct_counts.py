"""Distinct counts over any range of days, from one stored summary a day.

A summary is a HyperLogLog sketch: it has a bounded size, and the union of two is the sketch
of both days together. A range of days is therefore answered from a few small rows, however
many lines there were. As a union with what is already in a sketch changes nothing, lines that
are added late, or twice after a failure, do no harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of the registers in a sketch: 16 KB at most, and a standard error of 0.8%.
REGISTERS = 14


def daily_summaries(df: DataFrame, day: str, item: str, registers: int = REGISTERS) -> DataFrame:
    """``day`` and the ``summary`` of the non-NULL items of each day."""
    known = df.where(F.col(day).isNotNull() & F.col(item).isNotNull())
    return known.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(item, F.lit(registers)).alias("summary"))


def add_days(df: DataFrame, day: str, item: str, path: str) -> None:
    """Summarise new rows and store them at ``path`` beside the earlier summaries, which are not read.

    A day may have several summaries; their union counts.
    """
    daily_summaries(df, day, item).write.mode("append").parquet(path)


def distinct_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The estimated number of distinct items from one day to another, both included, in one row."""
    union = F.hll_union_agg("summary")
    return summaries.where(F.col("day").between(first, last)).agg(F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).alias("items"))


def distinct_by_month_range(summaries: DataFrame) -> DataFrame:
    """``first_month``, ``last_month`` and ``items`` for every pair of months with summaries.

    The days of a month are united once. Each range then adds one month to the range before
    it, so a sketch is read once for each pair. The pairs depend on the calendar alone.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("summary").alias("summary"))
    firsts = months.select(F.col("last_month").alias("first_month"))
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = months.join(firsts, F.col("first_month") <= F.col("last_month"))
    return pairs.select("first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("summary").over(growing)).alias("items"))
