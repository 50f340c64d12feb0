"""Column-level helpers built only from Spark's own functions (no Python UDFs)."""

from sprocket.functions.calendar import (
    date_lit,
    month_boundaries,
    timestamp_lit,
    year_boundaries,
    yyyymmdd_to_date,
)
from sprocket.functions.text import map_code, percent_text, strip_spaces

__all__ = [
    "date_lit",
    "timestamp_lit",
    "month_boundaries",
    "year_boundaries",
    "yyyymmdd_to_date",
    "map_code",
    "percent_text",
    "strip_spaces",
]
