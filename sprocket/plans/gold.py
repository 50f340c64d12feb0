"""The star schema: customer and product dimensions around the sales-line fact.

Both dimensions carry dense surrogate keys (``operators.keys``). The fact
looks its keys up by business key with left joins, so orphan lines stay
with NULL keys, and a business key matching several dimension rows
multiplies its lines, exactly as the stored fact would.

``StarSchema`` gives every query one way to read sales lines with the
dimension attributes it needs. Built from the cleaned layer, the
attributes travel through the same join that looks up the keys, so a
query joins each dimension once instead of building the fact and joining
back. Built from stored gold tables, it joins the fact to the stored
dimensions on their keys. Surrogate keys are only computed when a query
asks for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.operators.keys import assign_surrogate_key
from sprocket.plans.silver import UNKNOWN, SilverTables
from sprocket.sources.schemas import GOLD_SCHEMAS


def resolve_attribute(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """``primary`` unless it is ``unknown``; then ``fallback``; then ``unknown``."""
    return F.when(primary != F.lit(unknown), primary).otherwise(F.coalesce(fallback, F.lit(unknown)))


def resolved_gender(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Each customer beside its CRM and ERP gender labels and the resolved gender."""
    joined = customers.alias("c").join(
        demographics.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left"
    )
    return joined.select(
        F.col("c.cst_id").alias("cst_id"),
        F.col("c.cst_gender").alias("crm_gender"),
        F.col("d.gen").alias("erp_gender"),
        resolve_attribute(F.col("c.cst_gender"), F.col("d.gen")).alias("gender"),
    )


CURRENT_PRODUCT_COLUMNS = ("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt")


def current_versions(products: DataFrame, end_col: str = "prd_end_dt") -> DataFrame:
    """Product versions still valid: those without an end date."""
    return products.where(F.col(end_col).isNull()).select(*CURRENT_PRODUCT_COLUMNS)


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Dimension rows before keying: CRM customers with ERP birth date, gender and country.

    Both lookups join on the CRM customer number, so the customers shuffle
    once and the second join reuses that partitioning.
    """
    joined = (
        customers.alias("c")
        .join(demographics.alias("d"), F.col("c.cst_key") == F.col("d.cid"), "left")
        .join(locations.alias("l"), F.col("c.cst_key") == F.col("l.cid"), "left")
    )
    return joined.select(
        F.col("c.cst_id").alias("customer_id"),
        F.col("c.cst_key").alias("customer_number"),
        F.col("c.cst_firstname").alias("first_name"),
        F.col("c.cst_lastname").alias("last_name"),
        F.col("l.cntry").alias("country"),
        F.col("c.cst_marital_status").alias("marital_status"),
        resolve_attribute(F.col("c.cst_gender"), F.col("d.gen")).alias("gender"),
        F.col("d.bdate").alias("birth_date"),
        F.col("c.cst_create_date").alias("create_date"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dimension rows before keying: current versions with their category attributes.

    The category lookup has a few dozen rows and does not grow, so Spark's
    size check broadcasts it.
    """
    current = current_versions(products)
    joined = current.alias("p").join(categories.alias("k"), F.col("p.cat_id") == F.col("k.id"), "left")
    return joined.select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("k.cat").alias("category"),
        F.col("k.subcat").alias("subcategory"),
        F.col("k.maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birth_date")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType) for f in GOLD_SCHEMAS[table]])


def dim_customers(rows: DataFrame) -> DataFrame:
    """Key the customer rows 1..N by customer id, country, gender, birth date (NULL first)."""
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_KEY_ORDER]
    return _conform(assign_surrogate_key(rows, order, "customer_key"), "dim_customers")


def dim_products(rows: DataFrame) -> DataFrame:
    """Key the product rows 1..N by start date, number, id and category columns (NULL first)."""
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_KEY_ORDER]
    return _conform(assign_surrogate_key(rows, order, "product_key"), "dim_products")


SALES_TO_FACT = {
    "order_number": "sls_ord_num",
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
LINE_COLUMNS = tuple(SALES_TO_FACT)


class StarSchema:
    """The fact and its two dimensions, read either from cleaned tables or from stored gold."""

    def __init__(
        self,
        *,
        silver: SilverTables | None = None,
        dim_customers: DataFrame | None = None,
        dim_products: DataFrame | None = None,
        fact_sales: DataFrame | None = None,
    ):
        self._silver = silver
        self._dim_customers = dim_customers
        self._dim_products = dim_products
        self._fact = fact_sales
        self._customer_rows: DataFrame | None = None
        self._product_rows: DataFrame | None = None

    @classmethod
    def from_silver(cls, silver: SilverTables) -> "StarSchema":
        return cls(silver=silver)

    @classmethod
    def from_gold(cls, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame) -> "StarSchema":
        return cls(dim_customers=dim_customers, dim_products=dim_products, fact_sales=fact_sales)

    @property
    def stored(self) -> bool:
        return self._silver is None

    @property
    def silver(self) -> SilverTables:
        if self._silver is None:
            raise ValueError("this star schema reads stored gold tables, not the cleaned layer")
        return self._silver

    # -- dimensions -------------------------------------------------------
    def customer_rows(self) -> DataFrame:
        """Customer dimension rows without their key (enough for counts and attributes)."""
        if self._customer_rows is None:
            if self.stored:
                self._customer_rows = self._dim_customers.drop("customer_key")
            else:
                s = self._silver
                self._customer_rows = customer_rows(s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)
        return self._customer_rows

    def product_rows(self) -> DataFrame:
        """Product dimension rows without their key."""
        if self._product_rows is None:
            if self.stored:
                self._product_rows = self._dim_products.drop("product_key")
            else:
                s = self._silver
                self._product_rows = product_rows(s.crm_prd_info, s.erp_px_cat_g1v2)
        return self._product_rows

    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            self._dim_customers = dim_customers(self.customer_rows())
        return self._dim_customers

    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            self._dim_products = dim_products(self.product_rows())
        return self._dim_products

    # -- fact -------------------------------------------------------------
    def fact_sales(self) -> DataFrame:
        """The sales fact: every cleaned line with its product and customer keys."""
        if self._fact is None:
            lines = self.lines(product=("product_key",), customer=("customer_key",))
            self._fact = _conform(lines, "fact_sales")
        return self._fact

    def lines(self, product: Sequence[str] = (), customer: Sequence[str] = ()) -> DataFrame:
        """Fact lines with the requested product and customer dimension columns.

        One row per fact row: a line matching two dimension rows appears twice,
        and orphan lines carry NULL dimension columns. Key columns
        (``product_key``, ``customer_key``) may be requested like any other.
        """
        product, customer = list(product), list(customer)
        if self.stored:
            return self._lines_from_gold(product, customer)
        return self._lines_from_silver(product, customer)

    def _lines_from_silver(self, product: list[str], customer: list[str]) -> DataFrame:
        sales = self._silver.crm_sales_details.select(
            *[F.col(src).alias(dst) for dst, src in SALES_TO_FACT.items()],
            F.col("sls_prd_key").alias("__prd_number"),
            F.col("sls_cust_id").alias("__cust_id"),
        )
        prod_src = self.dim_products() if "product_key" in product else self.product_rows()
        cust_src = self.dim_customers() if "customer_key" in customer else self.customer_rows()
        prod = prod_src.select(F.col("product_number").alias("__prd_number_d"), *product)
        cust = cust_src.select(F.col("customer_id").alias("__cust_id_d"), *customer)
        joined = (
            sales.join(prod, F.col("__prd_number") == F.col("__prd_number_d"), "left")
            .join(cust, F.col("__cust_id") == F.col("__cust_id_d"), "left")
        )
        return joined.select(*LINE_COLUMNS, *product, *customer)

    def _lines_from_gold(self, product: list[str], customer: list[str]) -> DataFrame:
        fact = self._fact
        out = fact
        p_extra = [c for c in product if c != "product_key"]
        c_extra = [c for c in customer if c != "customer_key"]
        if c_extra:  # first, since customers are many and lines move for them: better before they carry product names
            dc = self._dim_customers.select(F.col("customer_key").alias("__ck"), *c_extra)
            out = out.join(dc, F.col("customer_key") == F.col("__ck"), "left")
        if p_extra:
            dp = self._dim_products.select(F.col("product_key").alias("__pk"), *p_extra)
            out = out.join(dp, F.col("product_key") == F.col("__pk"), "left")
        return out.select(*LINE_COLUMNS, *product, *customer)
