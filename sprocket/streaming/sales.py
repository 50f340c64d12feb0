"""Streaming variants of the sales cleaning and the monthly sales totals.

Both read raw sales files as they land in a folder (``source``: a folder
or glob of Parquet files in the raw sales schema) and keep their progress
in a checkpoint folder, so a stopped job restarts where it left off
without losing or repeating a line.

* ``stream_sales_to_silver`` cleans each micro-batch with the same column
  expressions as the batch job and appends it to a Parquet sink, whose
  commit log makes every batch land exactly once.
* ``stream_monthly_sales`` keeps running per-month totals in the state
  store. No watermark is set: a line weeks older than the newest one
  still updates its own month, and the state holds one row per month.
  After every batch the complete totals are written as a new committed
  version of a table, so readers always see a whole snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.plans.explore import TOTAL
from sprocket.plans.silver import clean_sales_lines
from sprocket.sinks.tables import TableStore
from sprocket.sources.schemas import RAW_SCHEMAS

CLEAN_SALES_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)


def raw_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines read as a stream, with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cleaned_sales_stream(raw: DataFrame) -> DataFrame:
    """Cleaned sales columns of a raw sales stream (stateless, per line)."""
    return clean_sales_lines(raw).select(*CLEAN_SALES_COLUMNS)


def stream_sales_to_silver(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Clean arriving sales lines and append them to the cleaned sales table.

    With ``available_now`` the job processes everything present and stops;
    otherwise it keeps running. Returns the cleaned table as read back.
    """
    cleaned = cleaned_sales_stream(raw_sales_stream(spark, source, max_files_per_trigger))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(output_path)
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(output_path)


MONTHLY_TABLE = "monthly_sales"
MONTHLY_LAYER = "stream"


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Per-month totals of cleaned lines with an order date (works on batch or stream)."""
    dated = cleaned.where(F.col("sls_order_dt").isNotNull())
    return dated.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.sum("sls_sales").cast(TOTAL).alias("total_sales"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def stream_monthly_sales(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep monthly totals current as lines arrive; returns the latest published totals."""
    totals = monthly_totals(cleaned_sales_stream(raw_sales_stream(spark, source, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each batch holds the complete totals, so a replayed one may be published
        # again; readers keep the version that they have opened.
        store.full_refresh(batch, MONTHLY_LAYER, MONTHLY_TABLE)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return store.read(MONTHLY_LAYER, MONTHLY_TABLE)
