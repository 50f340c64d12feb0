"""Buying spells kept current while sales lines stream in, however late a line comes.

A spell is a run of one customer's order dates without a gap of more than 30 days. A late line
may extend a spell or join two, so windows that close cannot be used. Instead every batch is
added to a table of purchases (one row for each customer, day and order), and the spells of the
customers that it brings are worked out anew from there and published.

Both tables only grow. Rows carry the batch and the attempt that wrote them, and a third
table lists the attempts that came to their end. A batch that is repeated after a stop writes
another attempt, and readers take the latest one of each batch, so no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.plans.explore import TOTAL
from sprocket.sinks.tables import new_version
from sprocket.streaming.sales import cleaned_sales_stream, raw_sales_stream

GAP_DAYS = 30
LATE_DAYS = 17 * 7
ATTEMPT = ("batch_id", "attempt")
PURCHASES = "customer_id bigint, order_date date, order_number string, line_count bigint, total_sales decimal(20,2), batch_id bigint, attempt string"
SPELLS = "customer_id bigint, spell_start date, spell_end date, total_orders bigint, line_count bigint, total_sales decimal(20,2), batch_id bigint, attempt string"
BATCHES = "newest_order_date date, late_lines bigint, batch_id bigint, attempt string"


def purchases(sales: DataFrame) -> DataFrame:
    """Cleaned sales lines summed by customer, day and order; those without a customer or an order date are left out."""
    known = sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
    keys = [F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_number")]
    return known.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"), F.sum("sls_sales").cast(TOTAL).alias("total_sales"))


def buying_spells(bought: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """The spells in a table of purchases, with their orders, lines and sales.

    The window runs over the different days of a customer, never over their lines.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    new = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_day)) > gap_days, F.lit(True))
    days = bought.select("customer_id", "order_date").distinct().withColumn("begins", F.when(new, F.col("order_date")))
    days = days.withColumn("spell_start", F.max("begins").over(by_day)).drop("begins")
    return bought.join(days, ["customer_id", "order_date"]).groupBy("customer_id", "spell_start").agg(
        F.max("order_date").alias("spell_end"), F.count_distinct("order_number").alias("total_orders"),
        F.sum("line_count").alias("line_count"), F.sum("total_sales").cast(TOTAL).alias("total_sales"))


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """The latest finished attempt of each batch with its newest order date and number of late lines; one row a batch."""
    batches = spark.read.schema(BATCHES).parquet(f"{root}/batches")
    return batches.groupBy("batch_id").agg(F.max_by(F.struct("attempt", "newest_order_date", "late_lines"), "attempt").alias("b")).select("batch_id", "b.*")


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each batch, how many lines were ordered over 17 weeks before the newest order of earlier batches."""
    return _finished(spark, root).select("batch_id", "late_lines")


def published_spells(spark: SparkSession, root: str) -> DataFrame:
    """The current spells: of each customer, those of the last batch that brought lines of theirs."""
    rows = spark.read.schema(SPELLS).parquet(f"{root}/spells").join(_finished(spark, root), [*ATTEMPT], "left_semi")
    last = rows.groupBy("customer_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["customer_id", "batch_id"]).drop(*ATTEMPT)


def _append(df: DataFrame, path: str, batch_id: int, attempt: str) -> None:
    df.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)}).write.mode("append").parquet(path)


def prepare(spark: SparkSession, root: str) -> None:
    """Create the three tables, empty, if they are missing."""
    for table, schema in (("purchases", PURCHASES), ("spells", SPELLS), ("batches", BATCHES)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{table}")


def add_batch(sales: DataFrame, batch_id: int, root: str) -> None:
    """Store a batch of cleaned sales lines and publish the spells of its customers."""
    spark, attempt = sales.sparkSession, new_version()
    before = _finished(spark, root).where(F.col("batch_id") < batch_id)
    _append(purchases(sales), f"{root}/purchases", batch_id, attempt)
    stored = spark.read.schema(PURCHASES).parquet(f"{root}/purchases")
    new = stored.where((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
    earlier = stored.join(before, [*ATTEMPT], "left_semi").join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    _append(buying_spells(earlier.select(new.columns).unionByName(new)), f"{root}/spells", batch_id, attempt)
    newest = before.agg(F.max("newest_order_date")).first()[0]
    late = F.datediff(F.lit(newest).cast("date"), "order_date") > LATE_DAYS
    found = new.agg(F.greatest(F.max("order_date"), F.lit(newest).cast("date")).alias("newest_order_date"), F.coalesce(F.sum(F.when(late, F.col("line_count"))), F.lit(0)).alias("late_lines"))
    _append(found, f"{root}/batches", batch_id, attempt)


def stream_buying_spells(
    spark: SparkSession, source: str, root: str, checkpoint_path: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> DataFrame:
    """Keep the spells under ``root`` current as sales files arrive at ``source``; returns them as published."""
    prepare(spark, root)
    cleaned = cleaned_sales_stream(raw_sales_stream(spark, source, max_files_per_trigger))
    writer = cleaned.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return published_spells(spark, root)
