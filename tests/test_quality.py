"""Each quality check, and their summary, on rows with known faults. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from sprocket.plans import checks
from sprocket.plans.silver import SilverTables
from sprocket.sources.raw import RawTables
from sprocket.sources.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS

AS_OF = dt.date(2025, 7, 1)
DAY = dt.date(2024, 1, 10)

EXPECTED = {
    "check_primary_key": {("A", 2), (None, 1)},
    "check_untrimmed": [(" Bike",), ("Bike ",)],
    "check_non_negative": [(Decimal(-1),), (None,)],
    "profile_product_lines": {("Road",), (None,)},
    "check_date_order": 2,
    "check_int_dates": [(None,), (-5,), (2024011,)],
    "check_amount_consistency": {(None, 1, Decimal(5)), (Decimal(0), 0, Decimal(5)), (Decimal(9), 2, Decimal(5))},
    "check_date_range": {(dt.date(1923, 12, 31),), (dt.date(2025, 7, 2),)},
    "profile_code_mapping": {("M", "Male"), (" f ", "Female"), (None, "Unknown")},
    "check_untrimmed_rows": {("1", "Bikes ", "City", "Yes", None)},
    "profile_subcategories": {("City",), (None,)},
    "inspect_categories": [("1", "Bikes ", "City", "Yes"), ("1", "Bikes ", "City", "Yes"), ("2", "Bikes", None, "No")],
}


@pytest.fixture(scope="module")
def tables(spark):
    def table(schema, rows):
        names = schema.names
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    money = lambda a, q, p: {"sls_sales": a and Decimal(a) if a != 0 else Decimal(0), "sls_quantity": q, "sls_price": Decimal(p)}
    categories = [dict(id="1", cat="Bikes ", subcat="City", maintenance="Yes")] * 2 + [dict(id="2", cat="Bikes", maintenance="No")]
    raw = {t: table(s, []) for t, s in RAW_SCHEMAS.items()}
    raw["erp_cust_az12"] = table(RAW_SCHEMAS["erp_cust_az12"], [
        dict(cid="A", bdate=dt.date(1923, 12, 31), gen="M"), dict(cid="A", bdate=dt.date(1924, 1, 1), gen="M"),
        dict(cid="B", bdate=AS_OF, gen=" f "), dict(bdate=dt.date(2025, 7, 2)), dict(cid="C", bdate=dt.date(2025, 7, 2)),
    ])
    raw["crm_sales_details"] = table(RAW_SCHEMAS["crm_sales_details"], [dict(sls_due_dt=d) for d in (0, -5, 2024011, 20240110, None)])
    raw["erp_px_cat_g1v2"] = table(RAW_SCHEMAS["erp_px_cat_g1v2"], categories)
    clean = {t: table(s, []) for t, s in CLEAN_SCHEMAS.items()}
    clean["crm_prd_info"] = table(CLEAN_SCHEMAS["crm_prd_info"], [
        dict(prd_nm=" Bike", prd_cost=Decimal(0), prd_line="Road"), dict(prd_nm="Bike ", prd_cost=Decimal(-1), prd_line="Road"), dict(prd_nm="Bike"),
    ])
    later, earlier = DAY + dt.timedelta(1), DAY - dt.timedelta(1)
    clean["crm_sales_details"] = table(CLEAN_SCHEMAS["crm_sales_details"], [
        dict(sls_order_dt=DAY, sls_ship_dt=earlier, sls_due_dt=later, **money(10, 2, 5)),
        dict(sls_order_dt=DAY, sls_ship_dt=None, sls_due_dt=earlier, **money(9, 2, 5)),
        dict(sls_order_dt=DAY, sls_ship_dt=DAY, sls_due_dt=None, **money(9, 2, 5)),
        dict(sls_order_dt=None, sls_ship_dt=DAY, sls_due_dt=DAY, **money(None, 1, 5)),
        dict(sls_order_dt=DAY, sls_ship_dt=later, sls_due_dt=later, **money(0, 0, 5)),
    ])
    clean["erp_px_cat_g1v2"] = table(CLEAN_SCHEMAS["erp_px_cat_g1v2"], categories)
    return RawTables(**raw), SilverTables(**clean)


@pytest.mark.parametrize("name", checks.CHECK_NAMES)
def test_check_returns_the_faulty_rows(tables, name):
    rows = [tuple(r) for r in checks.run_check(name, *tables, AS_OF).collect()]
    want = EXPECTED[name]
    if isinstance(want, int):
        assert len(rows) == want
    else:
        assert len(rows) == len(want) and sorted(rows, key=str) == sorted(want, key=str)


def test_summary_counts_the_rows_of_every_check(tables):
    got = {r.check_name: r.flagged_rows for r in checks.quality_summary(*tables, AS_OF).collect()}
    assert got == {name: want if isinstance(want, int) else len(want) for name, want in EXPECTED.items()}
