"""Text helpers: space stripping, code-to-label mapping and percent formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(value: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(value)


def normalized_code(value: Column) -> Column:
    """A code compared without surrounding spaces and without regard to case."""
    return F.upper(F.trim(value))


def map_code(value: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Map a normalised code to its label; unmatched values and NULL take ``default``.

    ``mapping`` keys are compared after stripping spaces and upper-casing, so
    ``' f '`` matches ``F``. The first matching key wins.
    """
    code = normalized_code(value)
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key.strip().upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def percent_text(ratio_times_100: Column) -> Column:
    """A percentage rounded half up to two places, written like ``12.34%``."""
    rounded = F.round(ratio_times_100, 2).cast("decimal(38,2)")
    return F.concat(rounded.cast("string"), F.lit("%"))
