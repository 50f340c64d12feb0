"""Exploration: dimensions, headline measures, magnitudes and rankings.

Every query reads sales lines through ``StarSchema.lines``: all fact lines
count, whatever their order date, orphans forming a NULL group. Rankings
sort the grouped rows with a total order and take the first ``n``, which
Spark runs as a distributed top-k rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.plans.gold import StarSchema

TOTAL = "decimal(20,2)"
MEAN_PRICE = "decimal(14,6)"


def full_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


# -- dimensions -------------------------------------------------------------
def distinct_countries(g: StarSchema) -> DataFrame:
    """Distinct customer countries, NULL first, exact text."""
    return g.customer_rows().select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def product_hierarchy(g: StarSchema) -> DataFrame:
    """Distinct category, subcategory and product name of current products."""
    cols = ["category", "subcategory", "product_name"]
    return (
        g.product_rows().select(*cols).distinct()
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    )


# -- headline measures ------------------------------------------------------
def total_sales(g: StarSchema) -> DataFrame:
    return g.lines().agg(F.sum("sales_amount").cast(TOTAL).alias("total_sales"))


def items_sold(g: StarSchema) -> DataFrame:
    return g.lines().agg(F.sum("quantity").cast("bigint").alias("items_sold"))


def avg_price(g: StarSchema) -> DataFrame:
    """Mean line price, each line counting once whatever its quantity."""
    return g.lines().agg(F.avg("price").cast(MEAN_PRICE).alias("avg_price"))


def total_orders(g: StarSchema) -> DataFrame:
    return g.lines().agg(F.count_distinct("order_number").alias("total_orders"))


def total_products(g: StarSchema) -> DataFrame:
    """Current product rows that have a name; repeated names count each time."""
    return g.product_rows().agg(F.count("product_name").alias("total_products"))


def total_customers(g: StarSchema) -> DataFrame:
    """Rows of the customer dimension."""
    return g.customer_rows().agg(F.count(F.lit(1)).alias("total_customers"))


def total_cust_with_orders(g: StarSchema) -> DataFrame:
    """Distinct known customers appearing in the fact.

    Every matched dimension row carries its own key, so over the cleaned
    layer this is the number of dimension rows whose customer id occurs in
    the sales lines: a semi join with the distinct ids sold to, with no keys to
    assign. Each task drops the repeats of a frequent customer before the shuffle.
    """
    if g.stored:
        lines = g.lines(customer=("customer_key",))
        return lines.agg(F.count_distinct("customer_key").alias("total_cust_with_orders"))
    sold_to = g.silver.crm_sales_details.select(F.col("sls_cust_id").alias("customer_id")).distinct()
    matched = g.customer_rows().join(sold_to, "customer_id", "left_semi")
    return matched.agg(F.count(F.lit(1)).alias("total_cust_with_orders"))


KEY_METRIC_TYPE = "decimal(38,6)"


def key_metrics(g: StarSchema) -> DataFrame:
    """The six headline measures as (measure_name, measure_value) rows.

    One aggregation each over the fact and both dimensions, unpivoted to rows and
    stacked, without a cross join. The fact's lookups read the dimensions' tables too.
    """
    def measure(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("measure_name"), value.cast(KEY_METRIC_TYPE).alias("measure_value"))

    fact = g.lines().agg(
        F.array(
            measure("Total Sales", F.sum("sales_amount")),
            measure("Total Quantity", F.sum("quantity")),
            measure("Average Price", F.avg("price").cast(MEAN_PRICE)),
            measure("Total Num. Orders", F.count_distinct("order_number")),
        ).alias("m")
    )
    products = g.product_rows().agg(
        F.array(measure("Total Num. Products", F.count_distinct("product_name"))).alias("m")
    )
    customers = g.customer_rows().agg(
        F.array(measure("Total Num. Customers", F.count(F.lit(1)))).alias("m")
    )
    stacked = fact.unionByName(products).unionByName(customers)
    return stacked.select(F.inline("m"))


# -- magnitudes -------------------------------------------------------------
def _count_by(df: DataFrame, col: str, out: str) -> DataFrame:
    return (
        df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc_nulls_first())
    )


def customers_by_country(g: StarSchema) -> DataFrame:
    return _count_by(g.customer_rows(), "country", "total_customers")


def customers_by_gender(g: StarSchema) -> DataFrame:
    return _count_by(g.customer_rows(), "gender", "total_customers")


def products_by_category(g: StarSchema) -> DataFrame:
    return _count_by(g.product_rows(), "category", "total_products")


def avg_cost_by_category(g: StarSchema) -> DataFrame:
    """Mean cost per category, rounded half away from zero to 2 places."""
    return (
        g.product_rows().groupBy("category")
        .agg(F.round(F.avg("cost"), 2).cast("decimal(14,2)").alias("avg_cost"))
        .orderBy(F.col("avg_cost").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_category(g: StarSchema) -> DataFrame:
    return (
        g.lines(product=("category",)).groupBy("category")
        .agg(F.sum("sales_amount").cast(TOTAL).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def _with_names(g: StarSchema, by_customer: DataFrame) -> DataFrame:
    # names join the grouped rows, so lines are shuffled with the key alone; orphan lines have no name
    return by_customer.join(g.dim_customers().select("customer_key", "first_name", "last_name"), "customer_key", "left")


def _revenue_per_customer(g: StarSchema) -> DataFrame:
    lines = g.lines(customer=("customer_key",))
    totals = lines.groupBy("customer_key").agg(F.sum("sales_amount").cast(TOTAL).alias("total_revenue"))
    return _with_names(g, totals).select(
        "customer_key", "first_name", "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "total_revenue",
    )


def _revenue_order() -> tuple[Column, Column]:
    return F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()


def revenue_by_customer(g: StarSchema) -> DataFrame:
    return _revenue_per_customer(g).orderBy(*_revenue_order())


def quantity_by_country(g: StarSchema) -> DataFrame:
    return (
        g.lines(customer=("country",)).groupBy("country")
        .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))
        .orderBy(F.col("quantity_sold").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


def quantity_by_country_product(g: StarSchema) -> DataFrame:
    return (
        g.lines(product=("product_name",), customer=("country",))
        .groupBy("country", "product_name")
        .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))
        .orderBy(
            F.col("country").asc_nulls_first(),
            F.col("quantity_sold").desc_nulls_last(),
            F.col("product_name").asc_nulls_first(),
        )
    )


# -- rankings ---------------------------------------------------------------
def _sales_by_product_name(g: StarSchema) -> DataFrame:
    return g.lines(product=("product_name",)).groupBy("product_name").agg(
        F.sum("sales_amount").cast(TOTAL).alias("total_sales")
    )


def _top_sales() -> tuple[Column, Column]:
    return F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()


def _bottom_sales() -> tuple[Column, Column]:
    return F.col("total_sales").asc_nulls_first(), F.col("product_name").asc_nulls_first()


def top_products(g: StarSchema, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue; ties by name."""
    return _sales_by_product_name(g).orderBy(*_top_sales()).limit(n)


def ranked_products(g: StarSchema, n: int = 5) -> DataFrame:
    """The top ``n`` product names with their rank 1..n.

    The rank of the first ``n`` rows of a total order is their position, so
    the top-k runs distributed first and only ``n`` rows are numbered.
    """
    top = _sales_by_product_name(g).orderBy(*_top_sales()).limit(n)
    rank = F.row_number().over(Window.orderBy(*_top_sales())).cast("int")
    return top.select("product_name", "total_sales", rank.alias("rnk_products")).orderBy("rnk_products")


def bottom_products(g: StarSchema, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue; a NULL total counts lowest."""
    return _sales_by_product_name(g).orderBy(*_bottom_sales()).limit(n)


def top_customers(g: StarSchema, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue; ties by key."""
    return _revenue_per_customer(g).orderBy(*_revenue_order()).limit(n)


def fewest_order_customers(g: StarSchema, n: int = 3) -> DataFrame:
    """The ``n`` ordering customers with the fewest distinct orders; ties by key."""
    orders = g.lines(customer=("customer_key",)).groupBy("customer_key").agg(F.count_distinct("order_number").alias("total_orders"))
    order = F.col("total_orders").asc(), F.col("customer_key").asc_nulls_first()
    fewest = _with_names(g, orders.orderBy(*order).limit(n))
    return fewest.orderBy(*order).select("customer_key", "first_name", "last_name", "total_orders")
