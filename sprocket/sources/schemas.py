"""Declared schemas of the raw, cleaned and gold tables.

Schemas are fixed and declared, never inferred. Every column is nullable and
no table has a declared key. Raw extracts bind their fields by position to
these column lists.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", T.LongType()),
        ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()),
        ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()),
        ("cst_gender", T.StringType()),
        ("cst_create_date", T.DateType()),
    ),
    "crm_prd_info": _schema(
        ("prd_id", T.LongType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", MONEY),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.TimestampNTZType()),
        ("prd_end_dt", T.TimestampNTZType()),
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.IntegerType()),
        ("sls_ship_dt", T.IntegerType()),
        ("sls_due_dt", T.IntegerType()),
        ("sls_sales", MONEY),
        ("sls_quantity", T.IntegerType()),
        ("sls_price", MONEY),
    ),
    "erp_cust_az12": _schema(
        ("cid", T.StringType()),
        ("bdate", T.DateType()),
        ("gen", T.StringType()),
    ),
    "erp_loc_a101": _schema(
        ("cid", T.StringType()),
        ("cntry", T.StringType()),
    ),
    "erp_px_cat_g1v2": _schema(
        ("id", T.StringType()),
        ("cat", T.StringType()),
        ("subcat", T.StringType()),
        ("maintenance", T.StringType()),
    ),
}

LOAD_STAMP = ("dwh_create_date", T.TimestampType())

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(*[(f.name, f.dataType) for f in RAW_SCHEMAS["crm_cust_info"]], LOAD_STAMP),
    "crm_prd_info": _schema(
        ("prd_id", T.LongType()),
        ("cat_id", T.StringType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", MONEY),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.DateType()),
        ("prd_end_dt", T.DateType()),
        LOAD_STAMP,
    ),
    "crm_sales_details": _schema(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.DateType()),
        ("sls_ship_dt", T.DateType()),
        ("sls_due_dt", T.DateType()),
        ("sls_sales", MONEY),
        ("sls_quantity", T.IntegerType()),
        ("sls_price", MONEY),
        LOAD_STAMP,
    ),
    "erp_cust_az12": _schema(*[(f.name, f.dataType) for f in RAW_SCHEMAS["erp_cust_az12"]], LOAD_STAMP),
    "erp_loc_a101": _schema(*[(f.name, f.dataType) for f in RAW_SCHEMAS["erp_loc_a101"]], LOAD_STAMP),
    "erp_px_cat_g1v2": _schema(*[(f.name, f.dataType) for f in RAW_SCHEMAS["erp_px_cat_g1v2"]], LOAD_STAMP),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        ("customer_key", T.LongType()),
        ("customer_id", T.LongType()),
        ("customer_number", T.StringType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("country", T.StringType()),
        ("marital_status", T.StringType()),
        ("gender", T.StringType()),
        ("birth_date", T.DateType()),
        ("create_date", T.DateType()),
    ),
    "dim_products": _schema(
        ("product_key", T.LongType()),
        ("product_id", T.LongType()),
        ("product_number", T.StringType()),
        ("product_name", T.StringType()),
        ("category_id", T.StringType()),
        ("category", T.StringType()),
        ("subcategory", T.StringType()),
        ("maintenance", T.StringType()),
        ("cost", MONEY),
        ("product_line", T.StringType()),
        ("start_date", T.DateType()),
    ),
    "fact_sales": _schema(
        ("order_number", T.StringType()),
        ("product_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("order_date", T.DateType()),
        ("ship_date", T.DateType()),
        ("due_date", T.DateType()),
        ("sales_amount", MONEY),
        ("quantity", T.IntegerType()),
        ("price", MONEY),
    ),
}

GOLD_TABLES = tuple(GOLD_SCHEMAS)
