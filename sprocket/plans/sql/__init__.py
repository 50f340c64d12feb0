"""DuckDB SQL stating what a query returns, one file for each query.

The SQL reads raw tables, cleaned tables (the raw names after ``clean_``) or the star
schema (``dim_customers``, ``dim_products``, ``fact_sales``) as views of those names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f.name[:-4] for f in resources.files(__package__).iterdir() if f.name.endswith(".sql"))


def over_raw_tables() -> list[str]:
    """Names of the queries whose SQL reads raw tables only."""
    return [name for name in available() if not any(x in reference_sql(name) for x in ("clean_", "dim_", "fact_sales"))]


def reference_sql(name: str) -> str:
    """The statement of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
