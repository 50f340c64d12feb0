"""Cleansing operators. Each takes and returns a DataFrame and is generic over column names.

All of them are narrow projections except ``dedup_latest`` and
``derive_validity``, which shuffle once on their grouping key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.functions.calendar import date_lit, timestamp_lit, yyyymmdd_to_date
from sprocket.functions.text import map_code, normalized_code, strip_spaces


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def dedup_latest(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by``; NULL keys form one group.

    ``order_by`` should be a total order over the non-key columns so that the
    kept row does not depend on partitioning; rows tied on every column are
    identical, so keeping either is the same. Spark pushes a partial
    per-key limit below the shuffle, so a hot key is reduced map-side.
    """
    window = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    rank = "__dedup_rank"
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) == 1).drop(rank)


def trim_text(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from the given text columns."""
    return df.withColumns({c: strip_spaces(F.col(c)) for c in _cols(cols)})


def standardize_codes(
    df: DataFrame, col: str, mapping: Mapping[str, str], default: str | None = "Unknown"
) -> DataFrame:
    """Replace a code column by its label: compared trimmed and upper-cased, else ``default``."""
    return df.withColumn(col, map_code(F.col(col), mapping, default))


def split_composite_key(
    df: DataFrame,
    col: str,
    prefix_col: str = "cat_id",
    rest_col: str | None = None,
    prefix_len: int = 5,
    separator: str = "-",
    replacement: str = "_",
) -> DataFrame:
    """Split ``col`` into a prefix (first ``prefix_len`` characters, separators replaced)
    and the rest after the one separator character that follows the prefix.

    The rest is the empty string for keys shorter than ``prefix_len + 2`` and
    NULL for a NULL key. ``rest_col`` defaults to replacing ``col`` itself.
    """
    key = F.col(col)
    prefix = F.replace(F.substring(key, 1, prefix_len), F.lit(separator), F.lit(replacement))
    rest = F.substr(key, F.lit(prefix_len + 2))
    return df.withColumns({prefix_col: prefix, rest_col or col: rest})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults, keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()}
    )


COPIES_PER_PIECE = 10_000


def derive_validity(
    df: DataFrame,
    keys: str | Sequence[str],
    start: str,
    end: str,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Rebuild ``end`` as the day before the next version's ``start`` within each key.

    Versions are ordered by start (NULL first), then ``tie_breaker``. The last
    version, and any version followed by a NULL start, gets a NULL end. The
    source value of ``end`` is discarded. ``start`` and ``end`` become dates.

    Exact copies of a row are collapsed first (a partial aggregation, so a
    large group of copies shrinks map-side) and the window runs over distinct
    versions only. Copies sit next to each other in version order, so every
    copy but the last ends the day before its own start, and the last one
    ends the day before the next distinct version; the copies are restored
    with that rule. They are dealt out in pieces first, so that no task has to
    restore a large group of copies alone.
    """
    copies, copy, piece = "__copies", "__copy", "__piece"
    source_cols = df.columns
    distinct = df.groupBy(*source_cols).agg(F.count(F.lit(1)).alias(copies))
    order = [F.col(start).asc_nulls_first()]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc_nulls_first())
    window = Window.partitionBy(*_cols(keys)).orderBy(*order)
    start_date = F.col(start).cast("date")
    versions = distinct.withColumn(end, F.date_sub(F.lead(start_date).over(window), 1))
    pieces = versions.withColumn(piece, F.explode(F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / COPIES_PER_PIECE))))
    first = F.col(piece) * COPIES_PER_PIECE + 1
    last = F.least(F.col(copies), first + COPIES_PER_PIECE - 1)
    restored = pieces.repartition(*_cols(keys), piece).withColumn(copy, F.explode(F.sequence(first, last)))
    own_start_minus_one = F.date_sub(start_date, 1)
    return restored.select(
        *[
            (F.when(F.col(copy) < F.col(copies), own_start_minus_one).otherwise(F.col(end)).alias(c)) if c == end
            else (start_date.alias(c) if c == start else F.col(c))
            for c in source_cols
        ]
    )


def repair_int_dates(df: DataFrame, cols: str | Iterable[str]) -> DataFrame:
    """Turn ``yyyymmdd`` integers into dates; anything but a real eight-digit day is NULL."""
    return df.withColumns({c: yyyymmdd_to_date(F.col(c)) for c in _cols(cols)})


def _money(value: Column, precision: int = 10, scale: int = 2) -> Column:
    # a value that does not fit fails the job instead of losing revenue
    return value.cast(f"decimal({precision},{scale})")


def repaired_amount(amount: Column, qty: Column, price: Column) -> Column:
    """Amount recomputed as ``qty * |price|`` when missing, non-positive or inconsistent."""
    product = qty * F.abs(price)
    return (
        F.when(amount.isNull() | (amount <= 0), product)
        .when(product.isNotNull() & (product != amount), product)
        .otherwise(amount)
    )


def repaired_price(amount: Column, qty: Column, price: Column) -> Column:
    """Price derived as ``amount / qty`` when missing or zero; a negative price is negated."""
    derived = F.round(F.try_divide(amount, F.when(qty != 0, qty)), 2)
    return F.when(price.isNull() | (price == 0), derived).when(price < 0, -price).otherwise(price)


def repair_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Replace the amount column by its repaired value, computed from the raw columns."""
    return df.withColumn(amount, _money(repaired_amount(F.col(amount), F.col(qty), F.col(price))))


def repair_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Replace the price column by its repaired value, computed from the raw columns."""
    return df.withColumn(price, _money(repaired_price(F.col(amount), F.col(qty), F.col(price))))


def repair_amount_and_price(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Both repairs in one projection, so neither sees the other's repaired value."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return df.withColumns(
        {amount: _money(repaired_amount(a, q, p)), price: _money(repaired_price(a, q, p))}
    )


def strip_key_prefix(df: DataFrame, col: str, prefix: str = "NAS") -> DataFrame:
    """Remove one leading ``prefix`` (compared in any letter case) from a key."""
    key = F.col(col)
    has_prefix = F.lower(F.substring(key, 1, len(prefix))) == F.lit(prefix.lower())
    return df.withColumn(col, F.when(has_prefix, F.substr(key, F.lit(len(prefix) + 1))).otherwise(key))


def null_future_dates(df: DataFrame, col: str, as_of: dt.date | Column) -> DataFrame:
    """Set dates after ``as_of`` to NULL; ``as_of`` itself and older dates are kept."""
    limit = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return df.withColumn(col, F.when(F.col(col) > limit, F.lit(None).cast("date")).otherwise(F.col(col)))


def strip_key_separators(df: DataFrame, col: str, separator: str = "-") -> DataFrame:
    """Remove every occurrence of ``separator`` from a key."""
    return df.withColumn(col, F.replace(F.col(col), F.lit(separator), F.lit("")))


def standardize_aliases(
    df: DataFrame, col: str, aliases: Mapping[str, str], blank: str = "Unknown"
) -> DataFrame:
    """Map known aliases (compared trimmed, any case) to names; NULL or blank to ``blank``.

    Any other value passes through exactly as it was, padding and case kept.
    """
    value = F.col(col)
    code = normalized_code(value)
    expr = F.when(value.isNull() | (code == F.lit("")), F.lit(blank))
    for alias, name in aliases.items():
        expr = expr.when(code == F.lit(alias.strip().upper()), F.lit(name))
    return df.withColumn(col, expr.otherwise(value))


def stamp_load_time(df: DataFrame, loaded_at: dt.datetime | None = None, col: str = "dwh_create_date") -> DataFrame:
    """Add the load-time audit column; the current time when ``loaded_at`` is not given."""
    stamp = F.current_timestamp() if loaded_at is None else timestamp_lit(loaded_at)
    return df.withColumn(col, stamp)
