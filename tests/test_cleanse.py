"""Hand-written edge cases of the cleansing operators and the cleaned-layer jobs."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from sprocket.operators import cleanse
from sprocket.plans import silver
from sprocket.sources.schemas import RAW_SCHEMAS


def test_repair_amount_and_price_read_raw_values(spark):
    rows = [
        (D("50"), 2, D("25")),
        (None, 2, D("25")),
        (D("0"), 2, D("25")),
        (D("-50"), 2, D("25")),
        (D("40"), 2, D("25")),
        (D("50"), 2, D("-25")),
        (D("50"), 2, None),
        (D("50"), 2, D("0")),
        (D("-50"), 2, None),
        (D("50"), 0, None),
        (D("50"), None, D("25")),
        (D("10"), 3, None),
        (None, 2, None),
    ]
    df = spark.createDataFrame(rows, "a decimal(10,2), q int, p decimal(10,2)")
    out = cleanse.repair_amount_and_price(df, "a", "q", "p").collect()
    got = [(r.a, r.p) for r in out]
    assert got == [
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("50.00"), D("25.00")),
        (D("0.00"), D("25.00")),
        (None, D("-25.00")),
        (D("50.00"), None),
        (D("50.00"), D("25.00")),
        (D("10.00"), D("3.33")),
        (None, None),
    ]


def test_price_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("1.15"), 2, None), (D("-1.15"), 2, None), (D("0.05"), 2, None)], "a decimal(10,2), q int, p decimal(10,2)")
    out = [r.p for r in cleanse.repair_price(df, "a", "q", "p").collect()]
    assert out == [D("0.58"), D("-0.58"), D("0.03")]


def test_dedup_latest_newest_wins_null_date_loses_null_ids_group(spark):
    schema = RAW_SCHEMAS["crm_cust_info"]
    rows = [
        (1, "K1", "a", "x", "S", "M", dt.date(2020, 1, 1)),
        (1, "K1", "b", "x", "S", "M", dt.date(2020, 1, 2)),
        (1, "K1", "c", "x", "S", "M", None),
        (None, "XX1", "n1", "x", "S", "M", dt.date(2020, 1, 1)),
        (None, "XX2", "n2", "x", "S", "M", dt.date(2020, 1, 1)),
        # equal dates: the smallest text columns win, NULL first
        (2, "K2", "z", "x", "S", "M", dt.date(2021, 1, 1)),
        (2, "K2", None, "x", "S", "M", dt.date(2021, 1, 1)),
        (2, "K2", "z", "x", "S", "M", dt.date(2021, 1, 1)),
    ]
    out = silver.latest_customers(spark.createDataFrame(rows, schema)).orderBy(F.col("cst_id").asc_nulls_first()).collect()
    assert [(r.cst_id, r.cst_key, r.cst_firstname) for r in out] == [(None, "XX1", "n1"), (1, "K1", "b"), (2, "K2", None)]


def test_codes_trim_spaces_only(spark):
    df = spark.createDataFrame([(" f ",), ("x",), (None,), ("\tF",), ("Female",)], "g string")
    out = [r.g for r in cleanse.standardize_codes(df, "g", silver.CUSTOMER_GENDER_LABELS, "Unknown").collect()]
    assert out == ["Female", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_trim_text_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta ",), ("   ",), (None,)], "n string")
    out = [r.n for r in cleanse.trim_text(df, "n").collect()]
    assert out == ["a b", "\ta", "", None]


def test_split_composite_key(spark):
    df = spark.createDataFrame([("AB-CD-XY-123",), ("AB-CD",), ("AB-CD-",), (None,)], "k string")
    out = [(r.cat_id, r.k) for r in cleanse.split_composite_key(df, "k", prefix_col="cat_id").collect()]
    assert out == [("AB_CD", "XY-123"), ("AB_CD", ""), ("AB_CD", ""), (None, None)]


def test_derive_validity_next_start_minus_one_day(spark):
    ts = dt.datetime
    rows = [
        (1, "A-1", ts(2020, 3, 1), ts(1990, 1, 1)),
        (2, "A-1", ts(2024, 3, 1), None),
        (3, "B-1", ts(2020, 3, 1), None),  # same number, other category code: its own group
        (4, "C-1", ts(2020, 1, 1), None),
        (5, "C-1", ts(2020, 1, 1), None),  # equal starts: the earlier id ends the day before
        (6, "D-1", None, None),
        (7, "D-1", ts(2021, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = {r.prd_id: r.prd_end_dt for r in silver.product_versions(df).collect()}
    assert out == {
        1: dt.date(2024, 2, 29), 2: None, 3: None,
        4: dt.date(2019, 12, 31), 5: None, 6: dt.date(2020, 12, 31), 7: None,
    }


def test_repair_int_dates(spark):
    df = spark.createDataFrame([(20130228,), (0,), (5489,), (None,), (20130231,), (20131301,), (19000101,), (-2013022,)], "d int")
    out = [r.d for r in cleanse.repair_int_dates(df, "d").collect()]
    assert out == [dt.date(2013, 2, 28), None, None, None, None, None, dt.date(1900, 1, 1), None]


def test_strip_prefix_separators_and_future_dates(spark):
    df = spark.createDataFrame([("NASAW1",), ("AW1",), ("AWNAS1",), ("nasNASx",), (None,)], "c string")
    assert [r.c for r in cleanse.strip_key_prefix(df, "c", "NAS").collect()] == ["AW1", "AW1", "AWNAS1", "NASx", None]
    df = spark.createDataFrame([("CU-0000-1",), ("CU1",), (None,)], "c string")
    assert [r.c for r in cleanse.strip_key_separators(df, "c").collect()] == ["CU00001", "CU1", None]
    as_of = dt.date(2025, 7, 1)
    df = spark.createDataFrame([(as_of,), (as_of + dt.timedelta(days=1),), (dt.date(1850, 1, 1),), (None,)], "d date")
    assert [r.d for r in cleanse.null_future_dates(df, "d", as_of).collect()] == [as_of, None, dt.date(1850, 1, 1), None]


def test_country_aliases_keep_other_values_untrimmed(spark):
    df = spark.createDataFrame([(" us",), (" ",), (None,), (" France",), ("de",), ("USA ",), ("",)], "c string")
    out = [r.c for r in cleanse.standardize_aliases(df, "c", silver.COUNTRY_ALIASES).collect()]
    assert out == ["United States", "Unknown", "Unknown", " France", "Germany", "United States", "Unknown"]


def test_clean_categories_copy_unchanged(spark):
    rows = [("PT_CH", "Parts", " Chains", "yes "), ("PT_CH", "Parts", " Chains", "yes ")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["erp_px_cat_g1v2"])
    out = silver.clean_categories(df, dt.datetime(2025, 7, 1)).collect()
    assert [(r.id, r.cat, r.subcat, r.maintenance) for r in out] == rows
    assert all(r.dwh_create_date == dt.datetime(2025, 7, 1) for r in out)


def test_derive_validity_exact_copies(spark):
    ts = dt.datetime
    rows = [(1, "A-1", ts(2020, 1, 1), None)] * 3 + [(2, "A-1", ts(2021, 1, 1), None)] + [(3, "B-1", None, None)] * 2
    df = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    out = sorted(((r.prd_id, r.prd_end_dt) for r in silver.product_versions(df).collect()), key=lambda x: (x[0], x[1] is None, x[1]))
    assert out == [
        (1, dt.date(2019, 12, 31)), (1, dt.date(2019, 12, 31)), (1, dt.date(2020, 12, 31)),
        (2, None), (3, None), (3, None),
    ]
