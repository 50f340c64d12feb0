"""Sequences that a given number of histories follow, found length by length."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_AT_ONCE = 100_000


def frequent_sequences(histories: DataFrame, column: str, least: int) -> list[tuple[tuple[str, ...], int]]:
    """Sequences of two or more items that at least ``least`` rows follow, with the number of those rows.

    ``column`` holds the items of each day, days in order. A row follows a sequence if its items
    come on days of their own in that order. Each pass over the rows counts the sequences that
    are one item longer than the frequent ones. Tasks exchange counts only, so neither their
    memory nor the shuffle grows with the number of rows. Store ``histories`` before, as it is
    read once for each length.
    """
    held = histories.select(F.explode(F.array_distinct(F.flatten(column))).alias("item")).groupBy("item").count()
    items = sorted(r.item for r in held.where(F.col("count") >= least).collect())
    found, longest = [], [(i,) for i in range(len(items))]
    while longest:
        # a longer sequence can only be frequent if it is so without its first item, too
        known = set(longest)
        further = [[i for i in range(len(items)) if (*s[1:], i) in known] for s in longest]
        counts = histories.select(column).mapInArrow(_counter(items, longest, further), "place int, item int, followers long")
        frequent = counts.groupBy("place", "item").agg(F.sum("followers").alias("followers")).where(F.col("followers") >= least).collect()
        longer = sorted(((*longest[r.place], r.item), r.followers) for r in frequent)
        found += [(tuple(items[i] for i in s), n) for s, n in longer]
        longest = [s for s, _ in longer]
    return found


def _counter(items: list[str], sequences: list[tuple[int, ...]], further: list[list[int]]) -> Callable:
    """A task's count of rows that follow each of the sorted ``sequences`` and then one of its ``further`` items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        followers = np.zeros((len(sequences), len(items)), np.int64)
        for batch in batches:
            days = pc.sum(pc.list_value_length(batch.column(0))).as_py() or 1
            rows = max(1, len(batch) * DAYS_AT_ONCE // days)
            for low in range(0, len(batch), rows):
                start, after = _days_after(batch.column(0).slice(low, rows), items)
                reached, last = [start], ()
                for place, sequence in enumerate(sequences):
                    shared = len(commonprefix([last, sequence]))
                    del reached[shared + 1:]
                    for item in sequence[shared:]:
                        then = after[item][reached[-1]]
                        reached.append(then[then > 0])
                    last = sequence
                    for item in further[place]:
                        followers[place, item] += np.count_nonzero(after[item][reached[-1]])
        place, item = followers.nonzero()
        yield pa.record_batch([pa.array(place, pa.int32()), pa.array(item, pa.int32()), pa.array(followers[place, item])], ["place", "item", "followers"])

    return count


def _days_after(histories: pa.ListArray, items: Sequence[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first day of each row, and by item and day the day after its next occurrence in the row, or 0.

    Days are numbered through all rows; each row has an empty day at its end.
    """
    lengths = pc.list_value_length(histories).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths + 1)
    days = histories.flatten()
    number = np.arange(len(days)) + np.repeat(np.arange(len(lengths)), lengths)
    bought = np.repeat(number, pc.list_value_length(days).to_numpy(zero_copy_only=False))
    codes = pc.fill_null(pc.index_in(days.flatten(), pa.array(items, pa.string())), -1).to_numpy(zero_copy_only=False)
    after = []
    for item in range(len(items)):
        following = np.full(len(row), len(row) - 1, np.int32)
        here = bought[codes == item]
        following[here] = here
        following = np.minimum.accumulate(following[::-1])[::-1]
        held = np.zeros(len(row), bool)
        held[here] = True
        after.append(np.where(held[following] & (row[following] == row), following + 1, 0).astype(np.int32))
    return np.cumsum(lengths + 1) - lengths - 1, after
