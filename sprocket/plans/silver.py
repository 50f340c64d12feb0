"""The cleaned layer: one job per raw table.

The six jobs do not depend on one another. Customers and products shuffle
once on their grouping key; the other four are narrow projections.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.operators import cleanse
from sprocket.sources.raw import RawTables
from sprocket.sources.schemas import CLEAN_SCHEMAS

# Code-to-label mappings of the cleaned layer (codes compared trimmed and upper-cased).
MARITAL_STATUS_LABELS = {"S": "Single", "M": "Married"}
CUSTOMER_GENDER_LABELS = {"M": "Male", "F": "Female"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}
UNKNOWN = "Unknown"
NO_PRODUCT_LINE = "N/A"
CUSTOMER_NUMBER_PREFIX = "NAS"

CUSTOMER_TIE_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gender")


def _finish(df: DataFrame, table: str, loaded_at: dt.datetime | None) -> DataFrame:
    stamped = cleanse.stamp_load_time(df, loaded_at)
    return stamped.select([F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMAS[table]])


def latest_customers(raw: DataFrame) -> DataFrame:
    """The newest version of each customer id (NULL ids form one group).

    The latest ``cst_create_date`` wins and a NULL date loses; ties are broken
    by the text columns in order, smallest first, NULL first, so exact repeats
    collapse and the choice never depends on input order.
    """
    order = [F.col("cst_create_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_COLUMNS
    ]
    return cleanse.dedup_latest(raw, "cst_id", order)


def clean_customer_columns(versions: DataFrame) -> DataFrame:
    """Trimmed names, labelled marital status and gender."""
    df = cleanse.trim_text(versions, ["cst_firstname", "cst_lastname"])
    df = cleanse.standardize_codes(df, "cst_marital_status", MARITAL_STATUS_LABELS, UNKNOWN)
    return cleanse.standardize_codes(df, "cst_gender", CUSTOMER_GENDER_LABELS, UNKNOWN)


def clean_customers(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest version per customer, with cleaned columns."""
    return _finish(clean_customer_columns(latest_customers(raw)), "crm_cust_info", loaded_at)


def product_versions(raw: DataFrame) -> DataFrame:
    """Raw product rows with validity rebuilt from the next version's start.

    Versions group by the raw key, before the category prefix is split off,
    so a product number filed under two category codes has two current rows.
    """
    return cleanse.derive_validity(raw, "prd_key", "prd_start_dt", "prd_end_dt", tie_breaker="prd_id")


def clean_products(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Split key, default cost, labelled line and rebuilt validity; names unchanged."""
    df = product_versions(raw)
    df = cleanse.split_composite_key(df, "prd_key", prefix_col="cat_id")
    df = cleanse.fill_defaults(df, {"prd_cost": 0})
    df = cleanse.standardize_codes(df, "prd_line", PRODUCT_LINE_LABELS, NO_PRODUCT_LINE)
    return _finish(df, "crm_prd_info", loaded_at)


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def clean_sales_lines(raw: DataFrame) -> DataFrame:
    """Real dates and repaired amounts and prices; every line kept, quantity unchanged."""
    df = cleanse.repair_int_dates(raw, SALES_DATE_COLUMNS)
    return cleanse.repair_amount_and_price(df, "sls_sales", "sls_quantity", "sls_price")


def clean_sales(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The cleaned sales-line table, stamped with the load time."""
    return _finish(clean_sales_lines(raw), "crm_sales_details", loaded_at)


def clean_demographics(raw: DataFrame, as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Customer number without its prefix, no future birth dates, labelled gender."""
    df = cleanse.strip_key_prefix(raw, "cid", CUSTOMER_NUMBER_PREFIX)
    df = cleanse.null_future_dates(df, "bdate", as_of)
    df = cleanse.standardize_codes(df, "gen", ERP_GENDER_LABELS, UNKNOWN)
    return _finish(df, "erp_cust_az12", loaded_at)


def clean_locations(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Customer number without hyphens and standard country names."""
    df = cleanse.strip_key_separators(raw, "cid", "-")
    df = cleanse.standardize_aliases(df, "cntry", COUNTRY_ALIASES, UNKNOWN)
    return _finish(df, "erp_loc_a101", loaded_at)


def clean_categories(raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup copied unchanged."""
    return _finish(raw, "erp_px_cat_g1v2", loaded_at)


@dataclass(frozen=True)
class SilverTables:
    """The six cleaned tables of one refresh."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CLEAN_SCHEMAS}


SILVER_BUILDERS = {
    "crm_cust_info": lambda raw, as_of, loaded_at: clean_customers(raw, loaded_at),
    "crm_prd_info": lambda raw, as_of, loaded_at: clean_products(raw, loaded_at),
    "crm_sales_details": lambda raw, as_of, loaded_at: clean_sales(raw, loaded_at),
    "erp_cust_az12": lambda raw, as_of, loaded_at: clean_demographics(raw, as_of, loaded_at),
    "erp_loc_a101": lambda raw, as_of, loaded_at: clean_locations(raw, loaded_at),
    "erp_px_cat_g1v2": lambda raw, as_of, loaded_at: clean_categories(raw, loaded_at),
}


def build_silver(raw: RawTables, as_of: dt.date, loaded_at: dt.datetime | None = None) -> SilverTables:
    """All six cleaned tables from the raw tables, as lazy DataFrames."""
    raw_tables = raw.as_dict()
    return SilverTables(
        **{name: build(raw_tables[name], as_of, loaded_at) for name, build in SILVER_BUILDERS.items()}
    )
