"""Invariants of the star schema over the odd data set, and brute-force checks."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprocket import jobs
from sprocket.operators import cleanse
from sprocket.plans import explore


def test_category_totals_add_up_to_total_sales(spark, data_dir):
    star = jobs._star(spark, f"{data_dir}/odd")
    total = explore.total_sales(star).first().total_sales
    by_category = explore.revenue_by_category(star).agg(F.sum("total_revenue")).first()[0]
    assert by_category == total


def test_fact_keeps_every_sales_line(spark, data_dir):
    star = jobs._star(spark, f"{data_dir}/odd")
    sales = star.silver.crm_sales_details
    fact = star.fact_sales()
    assert fact.count() >= sales.count()
    # each line appears once per matching product row times matching customer rows
    prod = star.dim_products().groupBy("product_number").count().withColumnRenamed("count", "np")
    cust = star.dim_customers().groupBy("customer_id").count().withColumnRenamed("count", "nc")
    expected = (
        sales.join(prod, sales.sls_prd_key == prod.product_number, "left")
        .join(cust, sales.sls_cust_id == cust.customer_id, "left")
        .agg(F.sum(F.coalesce("np", F.lit(1)) * F.coalesce("nc", F.lit(1)))).first()[0]
    )
    assert fact.count() == expected


def test_validity_intervals_do_not_overlap(spark, data_dir):
    versions = jobs.derive_validity(spark, f"{data_dir}/odd").where(F.col("prd_start_dt").isNotNull()).distinct()
    a, b = versions.alias("a"), versions.alias("b")
    overlapping = a.join(
        b,
        (F.col("a.prd_key") == F.col("b.prd_key"))
        & (F.col("a.prd_id") != F.col("b.prd_id"))
        & (F.col("a.prd_start_dt") < F.col("b.prd_start_dt"))
        & (F.col("a.prd_end_dt").isNull() | (F.col("a.prd_end_dt") >= F.col("b.prd_start_dt"))),
    )
    assert overlapping.count() == 0


def test_dimension_keys_dense(spark, data_dir):
    star = jobs._star(spark, f"{data_dir}/odd")
    for df, key in ((star.dim_customers(), "customer_key"), (star.dim_products(), "product_key")):
        stats = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def _brute_price(amount, qty, price):
    if price is None or price == 0:
        if amount is None or qty in (None, 0):
            return None
        return (amount / Decimal(qty)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return -price if price < 0 else price


money = st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: Decimal(c).scaleb(-2)))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(money, st.one_of(st.none(), st.integers(-50, 50)), money), min_size=1, max_size=40))
def test_price_repair_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a decimal(10,2), q int, p decimal(10,2)")
    got = [r.p for r in cleanse.repair_price(df, "a", "q", "p").collect()]
    assert got == [_brute_price(a, q, p) for a, q, p in rows]
