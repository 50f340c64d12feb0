"""How customers and orders stood on any day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprocket.operators import cleanse
from sprocket.plans.silver import CUSTOMER_TIE_COLUMNS, clean_customer_columns

HISTORY_COLUMNS = {
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "marital_status": "cst_marital_status",
    "gender": "cst_gender",
}


def customer_history(raw: DataFrame) -> DataFrame:
    """The master data of every customer over time, from all delivered versions.

    A version holds from its creation date until the day before the next one; versions that
    change nothing extend the one before. Of several with one date, the one that the cleaned
    table would prefer counts. A customer without any dated version has one row with
    ``valid_from`` NULL. The latest row has ``valid_to`` NULL and the values of the cleaned table.

    Versions of one customer and day are reduced to one before the shuffle, so the windows
    see no more rows of a customer than there are days.
    """
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_COLUMNS]
    versions = cleanse.dedup_latest(raw.where("cst_id IS NOT NULL"), ["cst_id", "cst_create_date"], order)
    customer = Window.partitionBy("cst_id")
    dated = F.max("cst_create_date").over(customer).isNotNull()
    versions = versions.withColumn("dated", dated).where(~F.col("dated") | F.col("cst_create_date").isNotNull())
    versions = clean_customer_columns(versions).select(
        F.col("cst_id").alias("customer_id"), *[F.col(c).alias(name) for name, c in HISTORY_COLUMNS.items()], F.col("cst_create_date").alias("valid_from"))
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    values = F.struct(*HISTORY_COLUMNS)
    changes = versions.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(by_date))).where("changed").drop("changed")
    return changes.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_date), 1))


def open_orders_by_day(sales: DataFrame) -> DataFrame:
    """Orders placed, shipped and still open on every day, from cleaned sales lines.

    An order is placed on the earliest order date of its lines and shipped on their latest
    ship date. One that has no ship date, or one before it was placed, stays open. The orders
    are counted by day first; the running sum passes over days only.
    """
    orders = sales.where("sls_ord_num IS NOT NULL").groupBy("sls_ord_num").agg(F.min("sls_order_dt").alias("placed"), F.max("sls_ship_dt").alias("shipped"))
    orders = orders.where("placed IS NOT NULL").select("placed", F.when(F.col("shipped") >= F.col("placed"), F.col("shipped")).alias("shipped"))
    events = orders.select(F.inline(F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped")),
        F.struct(F.col("shipped").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("shipped")))))
    counts = events.where("day IS NOT NULL").groupBy("day").agg(F.sum("placed").alias("orders_placed"), F.sum("shipped").alias("orders_shipped"))
    # days without orders are added as gaps after the day before them
    by_day = Window.orderBy("day")
    counts = counts.withColumn("open_orders", F.sum(F.col("orders_placed") - F.col("orders_shipped")).over(by_day))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    days = counts.withColumn("until", until).withColumn("each", F.explode(F.sequence("day", "until")))
    on_the_day = lambda name: F.when(F.col("each") == F.col("day"), F.col(name)).otherwise(0).cast("bigint").alias(name)
    return days.select(F.col("each").alias("day"), on_the_day("orders_placed"), on_the_day("orders_shipped"), "open_orders")
