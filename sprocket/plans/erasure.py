"""Raw rows as they would be if some customers had never been recorded.

Sales lines stay, without the customer. A customer is found by id among the CRM customers;
their customer keys then lead to the rows without an id and to those of the ERP tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.operators import cleanse
from sprocket.plans.silver import CUSTOMER_NUMBER_PREFIX
from sprocket.sources.raw import RawTables


def _distinct(values: DataFrame, value: Column, name: str) -> DataFrame:
    """The distinct values that are not null, as a column of that name.

    They are grouped by a struct, so a join deals them out anew; only a join between two
    fresh shuffles can be split where a customer is frequent.
    """
    return values.where(value.isNotNull()).select(F.struct(value.alias(name)).alias("k")).distinct().select("k.*")


def erased_ids(requests: DataFrame) -> DataFrame:
    """``erased_id``: the ids in the column ``customer_id`` of the requests."""
    return _distinct(requests, F.col("customer_id").cast("bigint"), "erased_id")


def erased_keys(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``erased_key``: the customer keys of all raw customer rows with such an id."""
    rows = customers.join(ids, F.col("cst_id") == F.col("erased_id"), "left_semi")
    return _distinct(rows, F.nullif("cst_key", F.lit("")), "erased_key")


def _customer_number(df: DataFrame, table: str, column: str) -> DataFrame:
    """Clean a customer number of an ERP table, so that it can be compared with customer keys."""
    if table == "erp_cust_az12":
        return cleanse.strip_key_prefix(df, column, CUSTOMER_NUMBER_PREFIX)
    return cleanse.strip_key_separators(df, column, "-")


def without_customers(raw: RawTables, ids: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
    """The four raw tables that name customers, without those of ``ids`` and ``keys``."""
    same_key = F.col("cst_id").isNull() & (F.col("cst_key") == F.col("erased_key"))
    customers = raw.crm_cust_info.join(ids, F.col("cst_id") == F.col("erased_id"), "left_anti").join(keys, same_key, "left_anti")
    lines = raw.crm_sales_details.join(ids, F.col("sls_cust_id") == F.col("erased_id"), "left")
    lines = lines.withColumn("sls_cust_id", F.when(F.col("erased_id").isNull(), F.col("sls_cust_id"))).drop("erased_id")
    erp = {}
    for table in ("erp_cust_az12", "erp_loc_a101"):
        numbered = _customer_number(getattr(raw, table).withColumn("number", F.col("cid")), table, "number")
        erp[table] = numbered.join(keys, F.col("number") == F.col("erased_key"), "left_anti").drop("number")
    return {"crm_cust_info": customers, "crm_sales_details": lines} | erp


def rejects_without_customers(rejects: DataFrame, ids: DataFrame, keys: DataFrame) -> DataFrame:
    """Rejected lines, without those that name an erased customer.

    Malformed lines have no sure columns. Lines of the customer tables go if any field is an
    erased id or key, sales lines if the third field, that of the customer, is an erased id.
    """
    place = ["table_name", "file", "line_number"]
    fields = rejects.select(*place, F.posexplode(F.split("raw_text", ",")).alias("field", "value")).withColumn("value", F.trim("value"))
    of = lambda *tables: F.col("table_name").isin(*tables)
    named = fields.where(of("crm_cust_info") | (of("crm_sales_details") & (F.col("field") == 2))).select(*place, "value")
    for table in ("erp_cust_az12", "erp_loc_a101"):
        named = named.unionByName(_customer_number(fields.where(of(table)), table, "value").select(*place, "value"))
    known = ids.select(F.col("erased_id").cast("string").alias("value")).unionByName(keys.select(F.col("erased_key").alias("value")))
    return rejects.join(named.join(known, "value", "left_semi").select(*place).distinct(), place, "left_anti")
