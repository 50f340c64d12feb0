"""Named jobs: each takes a session and the folder holding the six raw tables.

Every job reads the raw tables (``{source_dir}/{table}.parquet``), rebuilds
whatever cleaned or gold tables it needs as lazy DataFrames and returns
its result without collecting it. Reporting dates are fixed here so the
same inputs always give the same results.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.operators import cleanse, distinct_counts
from sprocket.operators.keys import assign_surrogate_key as _assign_key
from sprocket.plans import analytics, checks, explore, forecast, gold, history, insights, reports, silver, warehouse
from sprocket.plans.gold import StarSchema
from sprocket.streaming import sales as sales_stream
from sprocket.streaming import spells as spells_stream
from sprocket.session import require_checkpoint_dir
from sprocket.sinks import clustered
from sprocket.sinks.tables import TableStore, new_version
from sprocket.sources.raw import RawTables, read_raw_parquet, read_raw_table
from sprocket.sources.schemas import RAW_TABLES

# Reporting date and load time of the named jobs.
AS_OF = dt.date(2025, 7, 1)
LOADED_AT = dt.datetime(2025, 7, 1, 0, 0, 0)
# First month of the year that demand is forecast for.
FORECAST_FROM = dt.date(2024, 1, 1)


def warehouse_store(spark: SparkSession) -> TableStore:
    """The warehouse's table store, under the session's warehouse folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return TableStore(spark, f"{root}/sprocket")


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_raw_table(spark, source_dir, table)


def _raw_all(spark: SparkSession, source_dir: str) -> RawTables:
    return read_raw_parquet(spark, source_dir)


def _silver(spark: SparkSession, source_dir: str) -> silver.SilverTables:
    return silver.build_silver(_raw_all(spark, source_dir), AS_OF, LOADED_AT)


def _star(spark: SparkSession, source_dir: str) -> StarSchema:
    return StarSchema.from_silver(_silver(spark, source_dir))


def _clean(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    build = silver.SILVER_BUILDERS[table]
    return build(_raw(spark, source_dir, table), AS_OF, LOADED_AT)


# -- cleansing operators on the raw tables ------------------------------------
def dedup_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.latest_customers(_raw(spark, source_dir, "crm_cust_info"))


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.trim_text(_raw(spark, source_dir, "crm_cust_info"), ["cst_firstname", "cst_lastname"])


def standardize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_cust_info")
    df = cleanse.standardize_codes(df, "cst_marital_status", silver.MARITAL_STATUS_LABELS, silver.UNKNOWN)
    df = cleanse.standardize_codes(df, "cst_gender", silver.CUSTOMER_GENDER_LABELS, silver.UNKNOWN)
    return df.select("cst_id", "cst_key", "cst_marital_status", "cst_gender")


def split_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info").select("prd_id", F.col("prd_key").alias("raw_key"))
    out = cleanse.split_composite_key(df, "raw_key", prefix_col="cat_id", rest_col="prd_key")
    return out.select("prd_id", "raw_key", "cat_id", "prd_key")


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _raw(spark, source_dir, "crm_prd_info").select("prd_id", "prd_key", "prd_cost")
    return cleanse.fill_defaults(df, {"prd_cost": 0})


def derive_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.product_versions(_raw(spark, source_dir, "crm_prd_info"))
    return df.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def repair_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.repair_int_dates(_raw(spark, source_dir, "crm_sales_details"), silver.SALES_DATE_COLUMNS)


def repair_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.repair_amount(_raw(spark, source_dir, "crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")


def repair_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.repair_price(_raw(spark, source_dir, "crm_sales_details"), "sls_sales", "sls_quantity", "sls_price")


def strip_key_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.strip_key_prefix(_raw(spark, source_dir, "erp_cust_az12"), "cid", silver.CUSTOMER_NUMBER_PREFIX)


def null_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.null_future_dates(_raw(spark, source_dir, "erp_cust_az12"), "bdate", AS_OF)


def strip_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.strip_key_separators(_raw(spark, source_dir, "erp_loc_a101"), "cid", "-")


def standardize_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.standardize_aliases(
        _raw(spark, source_dir, "erp_loc_a101"), "cntry", silver.COUNTRY_ALIASES, silver.UNKNOWN
    )


# -- cleaned tables -----------------------------------------------------------
def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "crm_cust_info")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "crm_prd_info")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "crm_sales_details")


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "erp_cust_az12")


def clean_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "erp_loc_a101")


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "erp_px_cat_g1v2")


# -- star schema --------------------------------------------------------------
def assign_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = clean_customers(spark, source_dir).select("cst_id")
    return _assign_key(customers, [F.col("cst_id").asc_nulls_first()], "customer_key")


def resolve_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.resolved_gender(clean_customers(spark, source_dir), clean_demographics(spark, source_dir))


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.current_versions(clean_products(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_customers()


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_products()


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact by order year, together with the dimensions its keys refer to; return it as stored."""
    return warehouse.stored_gold(_store_gold(spark, source_dir))["fact_sales"]


def _store_gold(spark: SparkSession, source_dir: str) -> TableStore:
    store = warehouse_store(spark)
    warehouse.build_gold(spark, store, new_version(), _silver(spark, source_dir))
    return store


def sales_by_order_year_range(spark: SparkSession, source_dir: str, first_year: int = 2021, last_year: int = 2023) -> DataFrame:
    """Yearly sales of a range of years; of the stored fact, only those years are read."""
    return analytics.sales_by_year(warehouse.stored_years(_store_gold(spark, source_dir), first_year, last_year))


def sales_stored_for_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact clustered by customer and product, and list its files with their keys."""
    require_checkpoint_dir(spark)
    path = f"{warehouse_store(spark).root}/sales_by_key/{new_version()}"
    clustered.write_clustered(_star(spark, source_dir).fact_sales().checkpoint(), path, "customer_key", "product_key")
    return clustered.file_index(spark, path)


# -- quality checks -----------------------------------------------------------
def _check(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return checks.run_check(name, _raw_all(spark, source_dir), _silver(spark, source_dir), AS_OF)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_primary_key")


def check_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_untrimmed")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_non_negative")


def profile_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "profile_product_lines")


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_date_order")


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_int_dates")


def check_amount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_amount_consistency")


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_date_range")


def profile_code_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "profile_code_mapping")


def check_untrimmed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "check_untrimmed_rows")


def profile_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "profile_subcategories")


def inspect_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _check(spark, source_dir, "inspect_categories")


def check_cleaned_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing customer numbers in the cleaned ERP tables, which multiply customers."""
    return checks.cleaned_key_check(_silver(spark, source_dir))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All twelve checks with their row counts, stored as this run's quality table."""
    store = warehouse_store(spark)
    run_id = new_version()
    return warehouse.run_quality_checks(store, _raw_all(spark, source_dir), _silver(spark, source_dir), AS_OF, run_id)


# -- exploration --------------------------------------------------------------
def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.distinct_countries(_star(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(_star(spark, source_dir))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_sales(_star(spark, source_dir))


def items_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.items_sold(_star(spark, source_dir))


def avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_price(_star(spark, source_dir))


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_orders(_star(spark, source_dir))


def total_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_products(_star(spark, source_dir))


def total_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_customers(_star(spark, source_dir))


def total_cust_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.total_cust_with_orders(_star(spark, source_dir))


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.key_metrics(_star(spark, source_dir))


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(_star(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(_star(spark, source_dir))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(_star(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(_star(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_category(_star(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.revenue_by_customer(_star(spark, source_dir))


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.quantity_by_country(_star(spark, source_dir))


def quantity_by_country_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.quantity_by_country_product(_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_products(_star(spark, source_dir))


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.ranked_products(_star(spark, source_dir))


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.bottom_products(_star(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.top_customers(_star(spark, source_dir))


def fewest_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.fewest_order_customers(_star(spark, source_dir))


# -- analytics ----------------------------------------------------------------
def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_year(_star(spark, source_dir))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_year_month(_star(spark, source_dir))


def approx_sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_sales_by_year_month(_star(spark, source_dir))


def sales_by_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_month_start(_star(spark, source_dir))


def running_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_monthly(_star(spark, source_dir))


def running_sales_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_yearly(_star(spark, source_dir))


def moving_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.moving_avg_price(_star(spark, source_dir))


def product_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_yoy(_star(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_share(_star(spark, source_dir))


def age_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.age_segments(_star(spark, source_dir), AS_OF)


def age_segments_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.age_segments_distinct_customers(_star(spark, source_dir), AS_OF)


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cost_segments(_star(spark, source_dir))


def spend_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.spend_segments(_star(spark, source_dir))


def sales_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_with_subtotals(_star(spark, source_dir))


def distinct_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each day's customers, then count the customers of every range of months from those."""
    path = f"{warehouse_store(spark).root}/daily_customers/{new_version()}"
    lines = _star(spark, source_dir).lines(customer=("customer_key",))
    distinct_counts.add_days(lines, "order_date", "customer_key", path)
    return distinct_counts.distinct_by_month_range(spark.read.parquet(path)).withColumnRenamed("items", "total_customer")


# -- report marts -------------------------------------------------------------
def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-customer report, published as the view ``customer_report``."""
    return warehouse.publish_view(reports.customer_report(_star(spark, source_dir), AS_OF), "customer_report")


def customer_report_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-customer report with the months between first and last order."""
    return reports.customer_report(_star(spark, source_dir), AS_OF, extended=True)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-product report, published as the view ``product_report``."""
    return warehouse.publish_view(reports.product_report(_star(spark, source_dir), AS_OF), "product_report")


def product_report_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_report(_star(spark, source_dir), AS_OF, extended=True)


# -- questions across layers ----------------------------------------------------
def product_profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.product_profit_by_year(clean_sales(spark, source_dir), clean_products(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.customer_retention(clean_sales(spark, source_dir), _raw(spark, source_dir, "crm_cust_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.products_bought_together(_raw(spark, source_dir, "crm_sales_details"), clean_products(spark, source_dir))


def frequent_purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    require_checkpoint_dir(spark)
    return insights.frequent_purchase_sequences(
        clean_sales(spark, source_dir), clean_products(spark, source_dir), _raw(spark, source_dir, "crm_cust_info"))


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw against modelled sales per order year."""
    raw = _raw(spark, source_dir, "crm_sales_details")
    cleaned = silver.clean_sales_lines(raw.withColumn("raw_sales", F.col("sls_sales")))
    lines = cleaned.select("sls_prd_key", "sls_cust_id", F.col("raw_sales").alias("sls_sales"), F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("amount"))
    star = _star(spark, source_dir)
    return insights.reconcile_sales(lines, star.customer_rows(), star.product_rows())


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_history(_raw(spark, source_dir, "crm_cust_info"))


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.open_orders_by_day(clean_sales(spark, source_dir))


def forecast_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product and month of 2024, forecast from the sales before, beside what was sold."""
    require_checkpoint_dir(spark)
    return forecast.forecast_demand(clean_sales(spark, source_dir), clean_products(spark, source_dir), FORECAST_FROM)


# -- layer refreshes ------------------------------------------------------------
def verify_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six raw tables, then count the rows of each as stored."""
    store = warehouse_store(spark)
    warehouse.load_bronze_tables(store, _raw_all(spark, source_dir), new_version())
    return warehouse.verify_load(store.read_layer("bronze", RAW_TABLES))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw tables, refresh the six cleaned tables from them and return the audit."""
    store = warehouse_store(spark)
    run_id = new_version()
    warehouse.load_bronze_tables(store, _raw_all(spark, source_dir), run_id)
    outcomes = warehouse.load_silver(spark, store, AS_OF, LOADED_AT, run_id)
    return warehouse.audit_frame(spark, outcomes)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh raw and cleaned layers, then build and commit the star schema."""
    store = warehouse_store(spark)
    run_id = new_version()
    warehouse.load_bronze_tables(store, _raw_all(spark, source_dir), run_id)
    warehouse.load_silver(spark, store, AS_OF, LOADED_AT, run_id)
    outcomes = warehouse.build_gold(spark, store, run_id)
    rows = [(o["table_name"], o["rows_loaded"]) for o in outcomes]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- streaming ------------------------------------------------------------------
def _raw_sales_files(source_dir: str) -> str:
    # The raw sales table as a file pattern, so a stream can watch its folder.
    return f"{source_dir.rstrip('/')}/crm_sales_details*.parquet"


def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    # One target and checkpoint for each source folder, so a later call goes on where the last one stopped.
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{warehouse_store(spark).root}/streams/{name}-{source}"


def stream_sales_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the raw sales lines that have arrived since the last call to the cleaned sales table."""
    root = _stream_root(spark, source_dir, "cleaned")
    return sales_stream.stream_sales_to_silver(
        spark, _raw_sales_files(source_dir), f"{root}/crm_sales_details", f"{root}/_checkpoint"
    )


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the raw sales lines that have arrived since the last call to the published monthly totals."""
    root = _stream_root(spark, source_dir, "monthly")
    return sales_stream.stream_monthly_sales(
        spark, _raw_sales_files(source_dir), TableStore(spark, root), f"{root}/_checkpoint"
    )


def stream_buying_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the raw sales lines that have arrived since the last call to the published buying spells."""
    root = _stream_root(spark, source_dir, "spells")
    return spells_stream.stream_buying_spells(spark, _raw_sales_files(source_dir), root, f"{root}/_checkpoint")
