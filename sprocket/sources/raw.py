"""Readers for the raw layer: the six extracts as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.sources.schemas import RAW_SCHEMAS, RAW_TABLES


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one load, keyed by their source names."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a DataFrame onto a raw table's declared column list and types."""
    schema = RAW_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table stored as ``{source_dir}/{table}.parquet``, in its declared schema."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
    return conform(df, table)


def read_raw_parquet(spark: SparkSession, source_dir: str) -> RawTables:
    """All six raw tables stored as Parquet files in one folder."""
    return RawTables(**{t: read_raw_table(spark, source_dir, t) for t in RAW_TABLES})
