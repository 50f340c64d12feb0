"""Calendar arithmetic that counts boundaries, and integer-date repair."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrDate = Column | dt.date | str


def _col(value: ColumnOrDate) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return date_lit(value)
    return F.col(value)


def date_lit(value: dt.date) -> Column:
    """A DATE literal, independent of the Python process's time zone."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP literal read in the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def year_boundaries(start: ColumnOrDate, end: ColumnOrDate) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``: 31 Dec to 1 Jan is 1."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def month_boundaries(start: ColumnOrDate, end: ColumnOrDate) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return (12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def yyyymmdd_to_date(value: Column | str) -> Column:
    """Date of an integer ``yyyymmdd``; NULL unless it has eight digits naming a real day.

    Pure integer arithmetic (no text parsing): the day must lie between 1 and
    the last day of its month, so 20210230 or month 13 give NULL.
    """
    v = _col(value)
    year = (v / 10000).cast("int")
    month = ((v / 100).cast("int") % 100).cast("int")
    day = (v % 100).cast("int")
    eight_digits = (v >= F.lit(10_000_000)) & (v <= F.lit(99_999_999))
    valid_month = eight_digits & (month >= 1) & (month <= 12)
    month_end = F.when(valid_month, F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    valid_day = valid_month & (day >= 1) & (day <= month_end)
    return F.when(valid_day, F.make_date(year, month, day))
