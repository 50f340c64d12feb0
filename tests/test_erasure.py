"""Erasing customers: the same warehouse as if they had never been recorded, in all layers or in none."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sprocket.plans import erasure, warehouse
from sprocket.sinks.tables import TableStore
from sprocket.sources.raw import RawTables
from sprocket.sources.schemas import RAW_SCHEMAS

AS_OF, LOADED_AT = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)

# made-up rows for the test: customer 1 has two versions, a row without id and one under another
# key; two rows without id belong to nobody, one of them without a key; an empty field is NULL
ROWS = {
    "crm_cust_info": ["1,CU1,Ann,Old,S,M,2020-01-01", "1,CU1,Ann,New,S,M,2024-01-01", ",CU1,Ann,,,,", "1,CU7,Ann,Else,S,M,2019-01-01",
                      "2,CU2,Bob,Stays,M,M,2020-01-01", ",CU9,No,Id,S,F,2021-01-01", ",,No,Key,S,F,", "2,,Bob,Older,M,M,2018-01-01"],
    "crm_prd_info": ["10,CY-CT-B1,Bike,100,R,2020-01-01,"],
    "crm_sales_details": ["O1,B1,1,20200105,20200110,20200115,100,1,100", "O2,B1,2,20200105,20200110,20200115,100,1,100",
                          "O3,B1,1,20210105,20210110,20210115,100,1,100", "O4,B1,,20210105,20210110,20210115,100,1,100"],
    "erp_cust_az12": ["NASCU1,1980-01-01,M", "CU7,1980-01-01,M", "NASCU2,1981-01-01,M", ",1982-01-01,F", "NAS,1983-01-01,F"],
    "erp_loc_a101": ["CU-1,DE", "C-U1,US", "CU-2,DE", "-,DE", ",DE"],
    "erp_px_cat_g1v2": ["CY_CT,Cycles,City,Yes"],
}
# the same without customer 1
LEFT = ROWS | {
    "crm_cust_info": ROWS["crm_cust_info"][4:],
    "crm_sales_details": [line.replace("B1,1,", "B1,,") for line in ROWS["crm_sales_details"]],
    "erp_cust_az12": ROWS["erp_cust_az12"][2:],
    "erp_loc_a101": ROWS["erp_loc_a101"][2:],
}


def _frame(spark, table, lines):
    names = RAW_SCHEMAS[table].names
    return spark.createDataFrame([[x or None for x in line.split(",")] for line in lines], ", ".join(f"{n} string" for n in names))


def _warehouse(spark, root, rows):
    store = TableStore(spark, root)
    warehouse.load_bronze_tables(store, RawTables(**{t: _frame(spark, t, lines) for t, lines in rows.items()}), "1")
    warehouse.load_silver(spark, store, AS_OF, LOADED_AT, "1")
    warehouse.build_gold(spark, store, "1")
    warehouse.publish_reports(store, AS_OF)
    return store


def _contents(store):
    return {
        (layer, table): sorted(map(str, store.read(layer, table).collect()))
        for layer in warehouse.LAYERS for table in store.current_versions(layer) if table != warehouse.REJECTS_TABLE
    }


def _requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id bigint")


def test_all_layers_stay_when_one_table_fails(spark, scratch_dir, monkeypatch):
    store = _warehouse(spark, scratch_dir, ROWS)
    before = [store.current_versions(layer) for layer in warehouse.LAYERS]

    def broken(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(warehouse.StarSchema, "dim_products", broken)
    with pytest.raises(warehouse.RefreshFailed):
        warehouse.erase_customers(spark, store, _requests(spark, 1), AS_OF, LOADED_AT, "2")
    assert [store.current_versions(layer) for layer in warehouse.LAYERS] == before
    audit = store.read_audit().where("run_id = '2'")
    assert {r.layer for r in audit.collect()} == {"bronze", "silver", "gold"} and audit.where("status = 'OK'").count() == 0


def test_what_an_earlier_application_left_is_listed(spark, scratch_dir):
    _warehouse(spark, scratch_dir, ROWS)
    later = TableStore(spark, scratch_dir)
    warehouse.erase_customers(spark, later, _requests(spark, 1), AS_OF, LOADED_AT, "2")
    # the four tables of each of the first two layers, the star schema and the reports
    assert len(later.superseded()) == 4 + 4 + 3 + 2
    assert all(spark.read.parquet(path).count() for path in later.superseded())


def test_no_request_erases_nobody(spark):
    raw = RawTables(**{t: _frame(spark, t, lines) for t, lines in ROWS.items()})
    ids = erasure.erased_ids(_requests(spark, None))
    left = erasure.without_customers(raw, ids, erasure.erased_keys(raw.crm_cust_info, ids))
    assert {t: df.count() for t, df in left.items()} == {t: len(ROWS[t]) for t in left}
    assert left["crm_sales_details"].agg(F.count("sls_cust_id")).first()[0] == 3


def test_a_short_list_of_erased_ids_goes_to_the_sales_lines(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    raw = RawTables(**{t: _frame(spark, t, lines) for t, lines in ROWS.items()})
    spark.range(100_000).withColumnRenamed("id", "customer_id").write.parquet(f"{scratch_dir}/requests")
    requests = spark.read.parquet(f"{scratch_dir}/requests").where("customer_id = 1")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the requests, more than those that are left
    try:
        with warehouse._written_aside(store, erasure.erased_ids(requests)) as ids:
            sales = erasure.without_customers(raw, ids, erasure.erased_keys(raw.crm_cust_info, ids))["crm_sales_details"]
            plan = sales._jdf.queryExecution().executedPlan().toString()
            assert sorted(str(r.sls_cust_id) for r in sales.collect()) == ["2", "None", "None", "None"]
        assert "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
