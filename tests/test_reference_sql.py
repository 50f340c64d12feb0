"""Every table query against its DuckDB reference SQL, on the small and the odd data sets."""

import pytest

from compare import compare, duckdb_over, register
from sprocket import jobs
from sprocket.plans import gold, silver
from sprocket.plans.sql import available, reference_sql
from sprocket.sources.raw import read_raw_parquet
from sprocket.sources.schemas import GOLD_TABLES, RAW_TABLES

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(spark, data_dir):
    """The raw tables, with the cleaned tables and the star schema that the library builds from them."""
    found = {}
    for name in DATASETS:
        folder = f"{data_dir}/{name}"
        found[name] = con = duckdb_over(folder)
        cleaned = silver.build_silver(read_raw_parquet(spark, folder), jobs.AS_OF, jobs.LOADED_AT)
        for table in RAW_TABLES:
            register(con, f"clean_{table}", getattr(cleaned, table))
        star = gold.StarSchema.from_silver(cleaned)
        for table in GOLD_TABLES:
            register(con, table, getattr(star, table)())
    return found


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query", available())
def test_query_matches_reference_sql(spark, data_dir, connections, dataset, query):
    result = getattr(jobs, query)(spark, f"{data_dir}/{dataset}")
    assert compare(result, connections[dataset], reference_sql(query)) == []
