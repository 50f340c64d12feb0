"""The warehouse's twelve data-quality checks and their summary.

Checks that guard an invariant pass when they return no rows; profiles
list values for a person to read. The summary counts every check's rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.operators import quality
from sprocket.plans import silver
from sprocket.plans.silver import SilverTables
from sprocket.sources.raw import RawTables

# Birth dates before this day are implausible.
OLDEST_PLAUSIBLE_BIRTH = dt.date(1924, 1, 1)

SALES_COLUMNS = (
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
)
CATEGORY_TEXT_COLUMNS = ("cat", "subcat", "maintenance")
CATEGORY_COLUMNS = ("id", "cat", "subcat", "maintenance")

CHECK_NAMES = (
    "check_primary_key",
    "check_untrimmed",
    "check_non_negative",
    "profile_product_lines",
    "check_date_order",
    "check_int_dates",
    "check_amount_consistency",
    "check_date_range",
    "profile_code_mapping",
    "check_untrimmed_rows",
    "profile_subcategories",
    "inspect_categories",
)


def run_check(name: str, raw: RawTables, cleaned: SilverTables, as_of: dt.date) -> DataFrame:
    """One named check over the raw and cleaned tables (lazy)."""
    if name == "check_primary_key":
        return quality.check_primary_key(raw.erp_cust_az12, "cid")
    if name == "check_untrimmed":
        return quality.check_untrimmed(cleaned.crm_prd_info, "prd_nm")
    if name == "check_non_negative":
        return quality.check_non_negative(cleaned.crm_prd_info, "prd_cost")
    if name == "profile_product_lines":
        return quality.profile_distinct(cleaned.crm_prd_info, "prd_line")
    if name == "check_date_order":
        sales = cleaned.crm_sales_details.select(*SALES_COLUMNS)
        return quality.check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
    if name == "check_int_dates":
        return quality.check_int_dates(raw.crm_sales_details, "sls_due_dt")
    if name == "check_amount_consistency":
        return quality.check_amount_consistency(cleaned.crm_sales_details, "sls_sales", "sls_quantity", "sls_price")
    if name == "check_date_range":
        return quality.check_date_range(raw.erp_cust_az12, "bdate", OLDEST_PLAUSIBLE_BIRTH, as_of)
    if name == "profile_code_mapping":
        return quality.profile_code_mapping(
            raw.erp_cust_az12, "gen", silver.ERP_GENDER_LABELS, silver.UNKNOWN, "gen_clean"
        )
    if name == "check_untrimmed_rows":
        return quality.check_untrimmed_rows(cleaned.erp_px_cat_g1v2, CATEGORY_TEXT_COLUMNS)
    if name == "profile_subcategories":
        return quality.profile_distinct(raw.erp_px_cat_g1v2, "subcat")
    if name == "inspect_categories":
        return quality.inspect_columns(cleaned.erp_px_cat_g1v2, CATEGORY_COLUMNS)
    raise KeyError(f"unknown check {name!r}")


def quality_summary(raw: RawTables, cleaned: SilverTables, as_of: dt.date) -> DataFrame:
    """One row per check: ``check_name`` and ``flagged_rows``, its number of rows.

    All checks of a table are counted in one pass over it; only repeated keys need a grouping of their own.
    """
    distinct = lambda *cols: F.count_distinct(F.struct(*cols))
    distinct_where = lambda bad, *cols: F.count_distinct(F.when(bad, F.struct(*cols)))
    amounts = ("sls_sales", "sls_quantity", "sls_price")
    repeated_keys = quality.check_primary_key(raw.erp_cust_az12, "cid")
    passes = [
        (repeated_keys, {"check_primary_key": F.count(F.lit(1))}),
        (raw.erp_cust_az12, {
            "check_date_range": distinct_where(quality.outside("bdate", OLDEST_PLAUSIBLE_BIRTH, as_of), "bdate"),
            "profile_code_mapping": distinct("gen"),
        }),
        (raw.crm_sales_details, {"check_int_dates": F.count_if(quality.bad_int_date("sls_due_dt"))}),
        (raw.erp_px_cat_g1v2, {"profile_subcategories": distinct("subcat")}),
        (cleaned.crm_prd_info, {
            "check_untrimmed": F.count_if(quality.untrimmed("prd_nm")),
            "check_non_negative": F.count_if(quality.negative_or_missing("prd_cost")),
            "profile_product_lines": distinct("prd_line"),
        }),
        (cleaned.crm_sales_details, {
            "check_date_order": F.count_if(quality.out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])),
            "check_amount_consistency": distinct_where(quality.inconsistent_amount(*amounts), *amounts),
        }),
        (cleaned.erp_px_cat_g1v2, {
            "check_untrimmed_rows": distinct_where(quality.untrimmed(*CATEGORY_TEXT_COLUMNS), *cleaned.erp_px_cat_g1v2.columns),
            "inspect_categories": F.count(F.lit(1)),
        }),
    ]
    counts = [
        df.agg(*[count.alias(name) for name, count in checks.items()]).unpivot([], list(checks), "check_name", "flagged_rows")
        for df, checks in passes
    ]
    return reduce(DataFrame.unionByName, counts)


def cleaned_key_check(cleaned: SilverTables) -> DataFrame:
    """Repeated or missing customer numbers in the cleaned ERP tables, which multiply customers."""
    demo = quality.check_primary_key(cleaned.erp_cust_az12.select("cid"), "cid")
    loc = quality.check_primary_key(cleaned.erp_loc_a101.select("cid"), "cid")
    return (
        demo.select(F.lit("erp_cust_az12").alias("table_name"), "cid", "cnt")
        .unionByName(loc.select(F.lit("erp_loc_a101").alias("table_name"), "cid", "cnt"))
    )
