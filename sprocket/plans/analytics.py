"""Analytics: trends over time, running totals, year-over-year, share and segments.

Trend and running-total queries count only lines with an order date; share
and segment queries count every line. Windows run over already-grouped
rows (one per month, year or product-year), never over raw lines.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.functions.calendar import date_lit, month_boundaries, year_boundaries
from sprocket.functions.text import percent_text
from sprocket.plans.explore import MEAN_PRICE, TOTAL
from sprocket.plans.gold import StarSchema

RUNNING_TOTAL = "decimal(30,2)"


def dated_lines(g: StarSchema, product: Sequence[str] = (), customer: Sequence[str] = ()) -> DataFrame:
    """Fact lines with a non-NULL order date (known once dates are repaired, so after the scan)."""
    return g.lines(product=product, customer=customer).where(F.col("order_date").isNotNull())


def _period_measures(exact: bool = True, rsd: float = 0.01) -> list[Column]:
    if exact:
        customers = F.count_distinct("customer_key")
        products = F.count_distinct("product_key")
    else:
        customers = F.approx_count_distinct("customer_key", rsd)
        products = F.approx_count_distinct("product_key", rsd)
    return [
        F.sum("sales_amount").cast(TOTAL).alias("total_sales"),
        customers.cast("bigint").alias("total_customer"),
        products.cast("bigint").alias("total_products"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.avg("price").cast(MEAN_PRICE).alias("avg_price"),
    ]


def _keyed_dated_lines(g: StarSchema) -> DataFrame:
    return dated_lines(g, product=("product_key",), customer=("customer_key",))


def sales_by_year(g: StarSchema) -> DataFrame:
    """Yearly sales, distinct customers and products, units and mean line price."""
    return (
        _keyed_dated_lines(g).groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(*_period_measures()).orderBy("order_year")
    )


def sales_by_year_month(g: StarSchema) -> DataFrame:
    """The same measures per calendar year and month number."""
    return (
        _keyed_dated_lines(g)
        .groupBy(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
        )
        .agg(*_period_measures()).orderBy("order_year", "order_month")
    )


def approx_sales_by_year_month(g: StarSchema, rsd: float = 0.01) -> DataFrame:
    """``sales_by_year_month`` with HyperLogLog++ distinct counts.

    Sums, units and mean price stay exact; the two distinct counts are
    sketches merged map-side, so no per-group distinct set is shuffled.
    ``rsd`` is the relative standard deviation of the estimate.
    """
    return (
        _keyed_dated_lines(g)
        .groupBy(
            F.year("order_date").cast("int").alias("order_year"),
            F.month("order_date").cast("int").alias("order_month"),
        )
        .agg(*_period_measures(exact=False, rsd=rsd)).orderBy("order_year", "order_month")
    )


def sales_by_month_start(g: StarSchema) -> DataFrame:
    """The same measures keyed by the first day of each month."""
    return (
        _keyed_dated_lines(g).groupBy(F.trunc("order_date", "month").alias("order_date"))
        .agg(*_period_measures()).orderBy("order_date")
    )


def _sales_per(g: StarSchema, unit: str) -> DataFrame:
    return (
        dated_lines(g).groupBy(F.trunc("order_date", unit).alias("order_date"))
        .agg(F.sum("sales_amount").cast(TOTAL).alias("total_sales"))
    )


def running_sales_monthly(g: StarSchema) -> DataFrame:
    """Monthly sales with a running total that restarts each calendar year."""
    monthly = _sales_per(g, "month")
    window = (
        Window.partitionBy(F.year("order_date")).orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(window).cast(RUNNING_TOTAL).alias("running_total_sales"),
    ).orderBy("order_date")


def _yearly_running(g: StarSchema, with_price: bool) -> DataFrame:
    aggs = [F.sum("sales_amount").cast(TOTAL).alias("total_sales")]
    if with_price:
        aggs.append(F.avg("price").cast(MEAN_PRICE).alias("avg_price"))
    yearly = dated_lines(g).groupBy(F.trunc("order_date", "year").alias("order_date")).agg(*aggs)
    # One row per year: a single ordered window over a handful of rows.
    window = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        "order_date", "total_sales",
        F.sum("total_sales").over(window).cast(RUNNING_TOTAL).alias("running_total_sales"),
    ]
    if with_price:
        cols.append(F.avg(F.col("avg_price").cast("double")).over(window).alias("moving_avg"))
    return yearly.select(*cols).orderBy("order_date")


def running_sales_yearly(g: StarSchema) -> DataFrame:
    """Yearly sales with an all-time running total."""
    return _yearly_running(g, with_price=False)


def moving_avg_price(g: StarSchema) -> DataFrame:
    """Yearly sales, running total and the cumulative mean of yearly mean prices."""
    return _yearly_running(g, with_price=True)


def _change_label(diff: Column, up: str, down: str, same: str) -> Column:
    return F.when(diff > 0, F.lit(up)).when(diff < 0, F.lit(down)).otherwise(F.lit(same))


def product_yoy(g: StarSchema) -> DataFrame:
    """Each product name's yearly sales against its previous sales year and its mean year.

    "Previous" is the previous year that had sales; the first year has no
    previous value and is labelled No Change.
    """
    yearly = (
        dated_lines(g, product=("product_name",))
        .groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name")
        .agg(F.sum("sales_amount").cast(TOTAL).alias("current_sales"))
    )
    by_year = Window.partitionBy("product_name").orderBy("order_year")
    whole = Window.partitionBy("product_name")
    prev = F.lag("current_sales").over(by_year)
    mean = F.avg("current_sales").over(whole)
    with_prev = yearly.select(
        "order_year", "product_name", "current_sales",
        prev.alias("prev_year_sales"),
        F.round(mean, 6).cast("decimal(38,6)").alias("product_sales_avg"),
    )
    diff = (F.col("current_sales") - F.col("prev_year_sales")).cast("decimal(21,2)")
    pct = F.try_divide(F.col("diff_prev_year_sales") * F.lit(100), F.when(F.col("prev_year_sales") != 0, F.col("prev_year_sales")))
    diff_avg = (F.col("current_sales") - F.col("product_sales_avg")).cast("decimal(38,6)")
    return (
        with_prev.withColumn("diff_prev_year_sales", diff)
        .select(
            "order_year", "product_name", "current_sales", "prev_year_sales", "diff_prev_year_sales",
            F.round(pct, 2).cast("decimal(38,2)").alias("yoy_pct_change"),
            _change_label(F.col("diff_prev_year_sales"), "Increase", "Decrease", "No Change").alias("prev_year_change"),
            "product_sales_avg",
            diff_avg.alias("diff_avg_sales"),
            _change_label(diff_avg, "Above Avg", "Below Avg", "Hit Avg").alias("hit_avg"),
        )
        .orderBy(F.col("product_name").asc_nulls_first(), "order_year")
    )


def category_share(g: StarSchema) -> DataFrame:
    """Each category's sales and its share of all sales as text like ``12.34%``.

    The grand total is summed over the grouped rows (one per category), so
    the fact is scanned once.
    """
    grouped = (
        g.lines(product=("category",)).groupBy("category")
        .agg(F.sum("sales_amount").cast(TOTAL).alias("total_sales"))
    )
    grand = F.sum("total_sales").over(Window.partitionBy())
    share = F.try_divide(F.col("total_sales") * F.lit(100), F.when(grand != 0, grand))
    return grouped.select(
        "category", "total_sales", percent_text(share).alias("part_of_whole")
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


# Age bands of the segment analysis: (inclusive upper bound, label); older is Retired.
AGE_SEGMENTS = ((9, "Child"), (17, "Teenager"), (29, "Young Adult"), (50, "Middle Age"), (65, "Close to Retirement"))
OLDEST_SEGMENT = "Retired"


def band(value: Column, bands: Sequence[tuple[object, str]], otherwise: str, inclusive: bool = True) -> Column:
    """Label ``value`` by the first band whose upper bound it does not exceed."""
    expr = None
    for bound, label in bands:
        cond = (value <= F.lit(bound)) if inclusive else (value < F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def _aged_lines(g: StarSchema, as_of: dt.date, customer: Sequence[str] = ()) -> DataFrame:
    lines = g.lines(customer=("birth_date", *customer)).where(F.col("birth_date").isNotNull())
    age = year_boundaries(F.col("birth_date"), date_lit(as_of))
    return lines.withColumn("age_category", band(age, AGE_SEGMENTS, OLDEST_SEGMENT))


def age_segments(g: StarSchema, as_of: dt.date) -> DataFrame:
    """Sales lines per customer age band (the count is of lines, not customers)."""
    return (
        _aged_lines(g, as_of).groupBy("age_category")
        .agg(F.count(F.lit(1)).alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "age_category")
    )


def age_segments_distinct_customers(g: StarSchema, as_of: dt.date) -> DataFrame:
    """Distinct customers per age band among customers with sales lines."""
    return (
        _aged_lines(g, as_of, customer=("customer_key",)).groupBy("age_category")
        .agg(F.count_distinct("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "age_category")
    )


# Cost ranges of current products: (inclusive upper bound, label), first band exclusive.
COST_SEGMENTS = ((100, "Below 100"), (500, "100-500"), (1000, "500-1000"))
TOP_COST_SEGMENT = "Above 1000"


def cost_range(cost: Column) -> Column:
    """Below 100, 100-500 (inclusive), 500-1000 (inclusive), else Above 1000."""
    below, *rest = COST_SEGMENTS
    expr = F.when(cost < F.lit(below[0]), F.lit(below[1]))
    for bound, label in rest:
        expr = expr.when(cost <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(TOP_COST_SEGMENT))


def cost_segments(g: StarSchema) -> DataFrame:
    """Current-product counts per cost range."""
    return (
        g.product_rows().groupBy(cost_range(F.col("cost")).alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.col("product_count").desc(), "cost_range")
    )


VIP_MIN_MONTHS = 12
VIP_MIN_SPEND = 5000


def customer_level(history: Column, spent: Column, min_months: int = VIP_MIN_MONTHS, vip_spend: float = VIP_MIN_SPEND) -> Column:
    """VIP: long history and spend above the threshold; Regular: long history and
    spend from 0 to it; otherwise New (NULL history or spend included)."""
    long_history = history >= F.lit(min_months)
    return (
        F.when(long_history & (spent > F.lit(vip_spend)), F.lit("VIP"))
        .when(long_history & (spent >= F.lit(0)) & (spent <= F.lit(vip_spend)), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def spend_segments(g: StarSchema, min_months: int = VIP_MIN_MONTHS, vip_spend: float = VIP_MIN_SPEND) -> DataFrame:
    """Customers per level by order-history length and total spend (all lines).

    Two aggregation stages: per customer, then per level. The orphan group
    has a level but counts 0, since only non-NULL keys are counted.
    """
    per_customer = g.lines(customer=("customer_key",)).groupBy("customer_key").agg(
        month_boundaries(F.min("order_date"), F.max("order_date")).alias("history"),
        F.sum("sales_amount").alias("spent"),
    )
    return (
        per_customer.groupBy(customer_level(F.col("history"), F.col("spent"), min_months, vip_spend).alias("cust_level"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "cust_level")
    )


def sales_with_subtotals(g: StarSchema) -> DataFrame:
    """Sales by country, category and order year, with totals over every combination of the three.

    ``all_countries``, ``all_categories`` and ``all_years`` tell a total from an unknown value;
    both are NULL. Orders and customers are distinct within each row. The lines are grouped once:
    by group for the sums, and by order and by customer for the groups that each is found in.
    Only these few groups are repeated for the eight combinations.
    """
    names = ("country", "category", "order_year")
    lines = g.lines(product=("category",), customer=("country", "customer_key")).withColumn("order_year", F.year("order_date"))
    entries = lines.select(F.struct(*names).alias("group"), "*", F.explode(F.array(*map(F.lit, ("sum", "order", "customer")))).alias("entry"))
    only = lambda entry, column: F.when(F.col("entry") == entry, F.col(column))
    found = entries.select(
        "group", only("sum", "group").alias("summed"), only("order", "order_number").alias("order"), only("customer", "customer_key").alias("customer"),
        only("sum", "sales_amount").alias("sales"), only("sum", "quantity").alias("units")).where("summed IS NOT NULL OR order IS NOT NULL OR customer IS NOT NULL")
    found = found.groupBy("summed", "order", "customer").agg(F.collect_set("group").alias("groups"), F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    flags = ("all_countries", "all_categories", "all_years")

    def totalled(group: Column, kept: tuple[bool, ...]) -> Column:
        values = [F.when(F.lit(k), group[c]).alias(c) for c, k in zip(names, kept, strict=True)]
        return F.struct(*values, *[F.lit(not k).alias(f) for f, k in zip(flags, kept, strict=True)])

    rows = F.array_distinct(F.flatten(F.transform("groups", lambda x: F.array(*[totalled(x, kept) for kept in itertools.product((True, False), repeat=3)]))))
    return found.select("summed", "order", "customer", "sales", "units", F.inline(rows)).groupBy(*names, *flags).agg(
        F.sum("sales").cast(TOTAL).alias("total_sales"),
        F.sum("units").cast("bigint").alias("total_qty"),
        F.count("order").alias("total_orders"),
        F.count("customer").alias("total_customers"),
    )


def price_elasticity(lines: DataFrame, product: str, price: str, units: str) -> DataFrame:
    """How strongly the units sold react to the price, by product.

    ``elasticity`` is the slope of the least-squares line of ln(units) on ln(price), each line
    weighing the same; NULL where a product has one price only. Both must be above 0. The
    slope follows from means and co-moments, which tasks merge, so a frequent product
    is summed where its lines lie.
    """
    slope = F.regr_slope(F.log(F.col(units).cast("double")), F.log(F.col(price).cast("double")))
    found = lines.groupBy(F.col(product).alias("product_number")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct(price).alias("price_count"), slope.alias("elasticity"))
    return found.withColumn("elasticity", F.when(F.col("price_count") > 1, F.col("elasticity")))
