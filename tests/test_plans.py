"""Plan shape: built-in expressions only, filters and columns pushed to the scan."""

import datetime as dt

from sprocket import jobs
from sprocket.plans.gold import StarSchema
from sprocket.sources.schemas import GOLD_SCHEMAS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_report_plans(spark, data_dir):
    for name in ("customer_report", "product_report", "clean_sales", "key_metrics"):
        plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_sales_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.total_sales(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "crm_sales_details" in line and "FileScan" in line][0]
    assert "sls_sales" in scan and "sls_ship_dt" not in scan and "sls_due_dt" not in scan


def _star(spark):
    """A stored star schema of two customers, one product and five lines, two of them without a customer."""
    day = dt.date(2024, 1, 5)
    line = lambda order, product, customer: {"order_number": order, "product_key": product, "customer_key": customer, "order_date": day, "sales_amount": None, "quantity": 1}
    rows = {
        "dim_customers": [{"customer_key": 1, "customer_number": "A"}, {"customer_key": 2, "customer_number": "B"}],
        "dim_products": [{"product_key": 1, "product_name": "Bike"}],
        "fact_sales": [line("O1", 1, 1), line("O1", None, 1), line(None, None, 2), line("O2", 1, None), line("O3", 1, None)],
    }
    return StarSchema.from_gold(**{
        t: spark.createDataFrame([tuple(r.get(c) for c in GOLD_SCHEMAS[t].names) for r in found], GOLD_SCHEMAS[t]) for t, found in rows.items()
    })


def test_stored_lines_look_up_customers_before_they_carry_product_names(spark):
    lines = _star(spark).lines(product=("product_name",), customer=("customer_number",))
    joins = [line for line in lines._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and "product_key" in joins[0] and "customer_key" in joins[1]
