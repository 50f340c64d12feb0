"""Questions across layers: profit by product version, retention, baskets, and a reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprocket.functions.calendar import month_boundaries
from sprocket.operators.frequent_sequences import frequent_sequences
from sprocket.operators.similar_texts import group_similar

TOTAL = "decimal(20,2)"


def product_profit_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross profit per product number and order year, from cleaned sales and product versions.

    Each line is costed at the version in force on its order date. Lines are first summed
    by product and day, so the range join with the versions works on grouped rows.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.where("sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum("sls_sales").alias("total"), F.sum(F.when(whole, F.col("sls_sales"))).alias("sales"),
        F.sum(F.when(whole, F.col("sls_quantity"))).alias("quantity"), F.count(F.lit(1)).alias("lines"), F.count(F.when(whole, 1)).alias("whole"))
    versions = products.where("prd_start_dt IS NOT NULL").select("prd_key", "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt").distinct()
    in_force = (F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt")) & (
        F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt")))
    latest = F.max(F.struct("prd_start_dt", "prd_id", "prd_cost"))["prd_cost"]
    costs = days.select("sls_prd_key", "sls_order_dt").join(versions, in_force).groupBy("sls_prd_key", "sls_order_dt").agg(latest.alias("cost"), F.lit(True).alias("known"))
    costed = days.join(costs, ["sls_prd_key", "sls_order_dt"], "left")
    known = F.coalesce("known", F.lit(False))
    return costed.groupBy(F.col("sls_prd_key").alias("product_number"), F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("total").cast(TOTAL).alias("total_sales"), F.sum(F.when(known, F.col("sales"))).cast(TOTAL).alias("costed_sales"),
        F.sum(F.when(known, F.col("quantity") * F.col("cost"))).cast("decimal(30,2)").alias("total_cost"),
        F.sum(F.col("lines") - F.when(known, F.col("whole")).otherwise(0)).alias("uncosted_lines"),
    ).select("product_number", "order_year", "total_sales", "costed_sales", "total_cost",
             (F.col("costed_sales") - F.col("total_cost")).cast("decimal(31,2)").alias("gross_profit"), "uncosted_lines")


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """How many of each month's new customers order again in each later month.

    The known customers join the months as rows without a month, so that only different months
    of a customer are moved, not all of its lines.
    """
    months = sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL").select(F.col("sls_cust_id").alias("customer"), F.trunc("sls_order_dt", "month").alias("month"))
    known = customers.where("cst_id IS NOT NULL").select(F.col("cst_id").alias("customer"), F.lit(None).cast("date").alias("month"))
    each = Window.partitionBy("customer")
    months = months.unionByName(known).distinct().withColumns({"cohort_month": F.min("month").over(each), "known": F.bool_or(F.col("month").isNull()).over(each)})
    months = months.where("known AND month IS NOT NULL")
    counts = months.groupBy("cohort_month", month_boundaries(F.col("cohort_month"), F.col("month")).cast("int").alias("months_since_first")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    counts = counts.withColumn("cohort_size", size)
    rate = F.round(F.col("active_customers").cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)"), 6).cast("decimal(7,6)")
    return counts.select("cohort_month", "months_since_first", "cohort_size", "active_customers", rate.alias("retention_rate"))


def products_bought_together(sales: DataFrame, products: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance (lift).

    Products are numbered, and each order becomes one row with its set of numbers, so that
    names are moved for the counted pairs only. An order of more than ``block`` products is cut
    into blocks, and every two blocks meet in a row of their own, so the pairs of a very large
    order spread over tasks.
    """
    # the numbers have to stay the same whenever they are read
    known = products.where("prd_key IS NOT NULL").select("prd_key").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    lines = sales.where("sls_ord_num IS NOT NULL").select("sls_ord_num", F.col("sls_prd_key").alias("prd_key")).join(known, "prd_key")
    orders = lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("id")).alias("items"))
    single = orders.select(F.explode("items").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("orders")).join(known, "id")
    total = orders.agg(F.count(F.lit(1)).alias("n"))

    size = F.size("items")
    small = orders.where(size.between(2, block)).select(F.col("items").alias("low"), F.col("items").alias("high"))
    last, part = F.floor((size - 1) / block).cast("int"), lambda i: F.slice("items", F.col(i) * block + 1, F.lit(block))
    large = orders.where(size > block).withColumn("last", last).withColumn("i", F.explode(F.sequence(F.lit(0), "last")))
    large = large.withColumn("j", F.explode(F.sequence("i", "last"))).select("sls_ord_num", "i", "j", part("i").alias("low"), part("j").alias("high"))
    meeting = small.unionByName(large.repartition("sls_ord_num", "i", "j").select("low", "high"))
    pairs = meeting.select(F.explode("low").alias("a"), "high").select("a", F.explode("high").alias("b")).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))

    for x in "ab":
        pairs = pairs.join(single.select(F.col("id").alias(x), F.struct("prd_key", "orders").alias(f"of_{x}")), x).drop(x)
    first, second = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    named = pairs.select(first["prd_key"].alias("product_a"), second["prd_key"].alias("product_b"), "orders_together", first["orders"].alias("orders_a"), second["orders"].alias("orders_b"))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # the number of orders is one row
    return named.join(F.broadcast(total)).select("*", lift.alias("lift")).drop("n")


def reconcile_sales(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per order year, what separates raw sales from the star schema.

    ``raw`` holds the raw lines with the cleaned ``order_date`` and ``amount`` beside
    ``sls_sales``; the others are the rows of the dimensions. A line gives a row in the
    star schema for each pair of matching dimension rows, so counting those is enough.
    """
    # grouped by a struct, the counts are not yet dealt out as the joins need them; only a
    # join between two fresh shuffles can be split where a product or customer is frequent
    by_product = products.groupBy(F.struct(F.col("product_number").alias("sls_prd_key")).alias("k")).agg(F.count(F.lit(1)).alias("p")).select("k.*", "p")
    by_customer = customers.groupBy(F.struct(F.col("customer_id").alias("sls_cust_id")).alias("k")).agg(F.count(F.lit(1)).alias("c")).select("k.*", "c")
    lines = raw.join(by_product, "sls_prd_key", "left").join(by_customer, "sls_cust_id", "left")
    rows = F.coalesce("p", F.lit(1)) * F.coalesce("c", F.lit(1))
    return lines.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("raw_lines"), F.sum("sls_sales").cast(TOTAL).alias("raw_sales"), F.sum("amount").cast(TOTAL).alias("cleaned_sales"),
        F.count_if(F.col("p").isNull()).alias("unknown_product_lines"), F.count_if(F.col("c").isNull()).alias("unknown_customer_lines"),
        F.count_if(rows > 1).alias("multiplied_lines"), F.sum(rows).alias("gold_lines"), F.sum(F.col("amount") * rows).cast(TOTAL).alias("gold_sales"))


def duplicate_customers(customers: DataFrame, demographics: DataFrame, edits: int = 2) -> DataFrame:
    """Customers entered more than once: those who share a birth date and nearly a name, from cleaned tables.

    Names are compared in lower case; ``edits`` characters may differ. Returns ``customer_id``,
    the ``group_id`` of the same person, which is their smallest id, and the ``group_size``.
    Customers without a first or last name or a birth date are left out.
    """
    named = customers.where("cst_id IS NOT NULL AND cst_firstname != '' AND cst_lastname != ''").select(
        F.col("cst_id").alias("customer_id"), "cst_key", F.lower(F.concat_ws(" ", "cst_firstname", "cst_lastname")).alias("name"))
    births = demographics.where("bdate IS NOT NULL").select(F.col("cid").alias("cst_key"), "bdate").distinct()
    return group_similar(named.join(births, "cst_key"), "customer_id", "bdate", "name", edits)


def frequent_purchase_sequences(sales: DataFrame, products: DataFrame, customers: DataFrame, percent: int = 5) -> DataFrame:
    """Which product categories customers buy one after another, from cleaned sales, products and raw customers.

    ``sequence`` names two or more categories, joined by ``>``, that at least ``percent`` of
    the customers bought in this order, each on a later day than the one before. A customer's
    lines are reduced to the categories of each day first, so a sequence is no longer than
    there are days.
    """
    categories = products.select(F.col("prd_key").alias("sls_prd_key"), "cat_id").where("cat_id IS NOT NULL").distinct()
    known = customers.select(F.col("cst_id").alias("sls_cust_id")).distinct()
    lines = sales.where("sls_order_dt IS NOT NULL").select("sls_cust_id", "sls_order_dt", "sls_prd_key").distinct()
    days = lines.join(categories, "sls_prd_key").join(known, "sls_cust_id", "left_semi").groupBy("sls_cust_id", "sls_order_dt").agg(F.collect_set("cat_id").alias("bought"))
    ordered = F.sort_array(F.collect_list(F.struct("sls_order_dt", "bought")))
    histories = days.groupBy("sls_cust_id").agg(ordered["bought"].alias("days")).select("days").checkpoint()
    least = max(1, -(-histories.count() * percent // 100))
    found = [(">".join(s), len(s), n) for s, n in frequent_sequences(histories, "days", least)]
    return sales.sparkSession.createDataFrame(found, "sequence string, length int, customers bigint")
