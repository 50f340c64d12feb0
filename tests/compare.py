"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

from sprocket.sources.schemas import RAW_TABLES


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the six raw tables registered as views."""
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return con


def register(con: duckdb.DuckDBPyConnection, name: str, df: DataFrame) -> None:
    """A Spark result as a DuckDB table."""
    con.register("arriving", df.toArrow())
    con.execute(f"CREATE TABLE {name} AS SELECT * FROM arriving")
    con.unregister("arriving")


def _norm(value, float_digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, float_digits)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized_rows(rows, float_digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, float_digits) for v in r) for r in rows), key=_key)


def compare(spark_df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, float_digits: int = 6) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    problems = []
    rel = con.sql(sql)
    if [c.lower() for c in rel.columns] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={rel.columns}")
        return problems
    got = normalized_rows(spark_df.collect(), float_digits)
    want = normalized_rows(rel.fetchall(), float_digits)
    if len(got) != len(want):
        problems.append(f"row count differs: spark={len(got)} sql={len(want)}")
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        problems.append(f"rows differ; e.g. only in sql: {missing} only in spark: {extra}")
    return problems
