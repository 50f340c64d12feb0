"""Jobs that store, publish or go on where they stopped, and questions with stated results."""

import datetime as dt
import shutil
from decimal import Decimal

from sprocket import jobs
from sprocket.plans import insights, silver
from sprocket.sinks.tables import TableStore

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales decimal(10,2), sls_quantity int"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_wise_cleaning_has_no_shuffle(spark, data_dir):
    for name in ("clean_categories", "clean_sales", "clean_locations"):
        assert "Exchange" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")), name


def test_reports_are_published_as_views(spark, data_dir):
    for name in ("customer_report", "product_report"):
        assert getattr(jobs, name)(spark, f"{data_dir}/sf0.001").count() == spark.table(name).count()


def test_stored_fact_is_read_by_year(spark, data_dir):
    every = {r.order_year: r for r in jobs.sales_by_year(spark, f"{data_dir}/sf0.001").collect()}
    some = jobs.sales_by_order_year_range(spark, f"{data_dir}/sf0.001", 2021, 2022)
    assert "PartitionFilters: [isnotnull(order_year" in _plan(some)
    assert some.collect() == [every[2021], every[2022]]
    assert jobs.sales_by_order_year_range(spark, f"{data_dir}/sf0.001", 2022, 2021).count() == 0


def test_streams_go_on_where_they_stopped(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001/crm_sales_details.parquet"
    lines = spark.read.parquet(source).count()
    for i in (1, 2):
        shutil.copy(source, f"{scratch_dir}/crm_sales_details_{i}.parquet")
        assert jobs.stream_sales_to_silver(spark, scratch_dir).count() == i * lines
        months = jobs.stream_monthly_sales(spark, scratch_dir).collect()
        assert months == jobs.stream_monthly_sales(spark, scratch_dir).collect()
        dated = silver.clean_sales_lines(spark.read.parquet(source)).where("sls_order_dt IS NOT NULL").count()
        assert sum(r.line_count for r in months) == i * dated


def test_the_newest_commit_is_current(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for version, rows in (("b", 2), ("a", 1)):
        store.commit([store.write(spark.range(rows), "layer", "t", version=version)])
    assert store.read("layer", "t").count() == 1


def test_profit_uses_the_version_in_force(spark):
    day = dt.date
    versions = [("P", 1, Decimal(10), day(2020, 1, 1), day(2020, 6, 30)), ("P", 2, Decimal(20), day(2020, 7, 1), None), ("P", 3, Decimal(5), None, None)]
    products = spark.createDataFrame(versions, "prd_key string, prd_id long, prd_cost decimal(10,2), prd_start_dt date, prd_end_dt date")
    lines = [
        ("1", "P", 1, day(2020, 6, 30), Decimal(50), 2), ("1", "P", 1, day(2020, 7, 1), Decimal(50), 2), ("1", "P", 1, day(2020, 7, 1), Decimal(50), 2),
        ("2", "P", 1, day(2020, 8, 1), None, 1), ("3", "P", 1, day(2019, 1, 1), Decimal(7), 1), ("4", "Q", 1, day(2020, 1, 1), Decimal(9), 1), ("5", "P", 1, None, Decimal(9), 1),
    ]
    got = {(r[0], r[1]): tuple(r)[2:] for r in insights.product_profit_by_year(spark.createDataFrame(lines, SALES), products).collect()}
    assert got == {("P", 2020): (150, 150, 100, 50, 1), ("P", 2019): (7, None, None, None, 1), ("Q", 2020): (9, None, None, None, 1)}


def test_retention_and_baskets(spark):
    day = dt.date
    lines = [
        ("1", "A", 1, day(2020, 1, 5), None, 1), ("1", "B", 1, day(2020, 1, 5), None, 1), ("2", "A", 2, day(2020, 1, 9), None, 1), ("3", "B", 1, day(2020, 3, 1), None, 1),
        ("3", "A", 1, day(2020, 3, 1), None, 1), ("4", "Z", 9, day(2020, 3, 1), None, 1), (None, "A", None, None, None, 1), ("5", "C", 3, day(2021, 1, 1), None, 1),
    ]
    sales = spark.createDataFrame(lines * 2, SALES)
    customers = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "cst_id long")
    got = {tuple(r) for r in insights.customer_retention(sales, customers).collect()}
    assert got == {(day(2020, 1, 1), 0, 2, 2, Decimal(1)), (day(2020, 1, 1), 2, 2, 1, Decimal("0.5")), (day(2021, 1, 1), 0, 1, 1, Decimal(1))}
    products = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "prd_key string")
    pairs = [tuple(r) for r in insights.products_bought_together(sales, products).collect()]
    assert pairs == [("A", "B", 2, 3, 2, 2 * 4 / 6)]


def test_retention_moves_months_and_looks_up_no_line(spark, capsys):
    sales = spark.createDataFrame([("1", "A", 1, dt.date(2020, 1, 5), None, 1), ("2", "A", None, dt.date(2020, 1, 5), None, 1)], SALES)
    retention = insights.customer_retention(sales, spark.createDataFrame([(1,), (2,), (None,)], "cst_id long"))
    retention.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan  # with one, Spark may move every line, or hold all customers in each task
    steps = plan.splitlines()
    moved = [below for step, below in zip(steps, steps[1:]) if "Exchange hashpartitioning(customer#" in step]
    assert moved and all("HashAggregate" in below for below in moved)
    assert [tuple(r) for r in retention.collect()] == [(dt.date(2020, 1, 1), 0, 1, 1, Decimal(1))]


def test_reconciliation_follows_from_the_stored_fact(spark, data_dir):
    rows = jobs.reconcile_sales(spark, f"{data_dir}/odd").collect()
    fact = jobs.fact_sales(spark, f"{data_dir}/odd")
    years = {r.y: (r.n, r.s) for r in fact.groupBy(fact.order_date.substr(1, 4).cast("int").alias("y")).agg({"*": "count", "sales_amount": "sum"}).toDF("y", "n", "s").collect()}
    assert {r.order_year: (r.gold_lines, r.gold_sales) for r in rows} == years
    assert sum(r.raw_lines for r in rows) == spark.read.parquet(f"{data_dir}/odd/crm_sales_details.parquet").count()
