"""Data-quality checks. Each returns the offending or profiled rows as a DataFrame.

A check that guards an invariant passes when it returns no rows; profiles
list values for a person to read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.functions.calendar import date_lit
from sprocket.functions.text import map_code, strip_spaces


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


# Row-wise conditions, shared by the checks and by summaries that count them in one pass.
def untrimmed(*cols: str) -> Column:
    return _any(F.col(c) != strip_spaces(F.col(c)) for c in cols)


def negative_or_missing(col: str) -> Column:
    return (F.col(col) < 0) | F.col(col).isNull()


def out_of_order(first: str, later: Sequence[str]) -> Column:
    return _any(F.col(first) > F.col(c) for c in later)


def bad_int_date(col: str, digits: int = 8) -> Column:
    return (F.col(col) <= 0) | (F.length(F.col(col).cast("string")) != digits)


def inconsistent_amount(amount: str, qty: str, price: str) -> Column:
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (a != q * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)


def outside(col: str, low: dt.date, high: dt.date) -> Column:
    return (F.col(col) < date_lit(low)) | (F.col(col) > date_lit(high))


def check_primary_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Key values that repeat or are NULL, with their row count ``cnt``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.where((F.col("cnt") > 1) | _any(F.col(k).isNull() for k in keys))


def check_untrimmed(df: DataFrame, col: str) -> DataFrame:
    """Values with leading or trailing spaces, one row per offending row."""
    return df.where(untrimmed(col)).select(col)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Values below zero or missing, one row per offending row; zero passes."""
    return df.where(negative_or_missing(col)).select(col)


def profile_distinct(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column, NULL being one value."""
    return df.select(col).distinct()


def check_date_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` falls after any of the ``later`` dates; NULL dates pass."""
    return df.where(out_of_order(first, later))


def check_int_dates(df: DataFrame, col: str, digits: int = 8) -> DataFrame:
    """Integer dates at most zero or not ``digits`` characters long; 0 shows as NULL."""
    return df.where(bad_int_date(col, digits)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def check_amount_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, qty, price) triples breaking amount = qty x price, or holding
    a missing or non-positive value; ordered by amount, NULL first."""
    bad = df.where(inconsistent_amount(amount, qty, price))
    return bad.select(amount, qty, price).distinct().orderBy(F.col(amount).asc_nulls_first())


def check_date_range(df: DataFrame, col: str, low: dt.date, as_of: dt.date) -> DataFrame:
    """Distinct dates before ``low`` or after ``as_of``."""
    return df.where(outside(col, low, as_of)).select(col).distinct()


def profile_code_mapping(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str, out: str | None = None
) -> DataFrame:
    """Each distinct raw code beside the label the mapping gives it."""
    return df.select(col, map_code(F.col(col), mapping, default).alias(out or f"{col}_clean")).distinct()


def check_untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct whole rows with leading or trailing spaces in any of ``cols``."""
    return df.where(untrimmed(*cols)).distinct()


def inspect_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The listed columns of every row, for reading."""
    return df.select(*cols)
