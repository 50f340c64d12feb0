"""Strict CSV loading, reject tables, versioned commits and refresh failures."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from sprocket.plans import warehouse
from sprocket.sinks.tables import TableStore
from sprocket.sources.raw import RawTables
from sprocket.sources.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, RAW_TABLES

CUSTOMER_HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gender,cst_create_date"


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _raw_extracts(scratch_dir, bad_sales=False):
    # made-up extracts for the test; bad_sales adds a deliberately truncated line
    rows = {
        "crm_cust_info": [CUSTOMER_HEADER, "1,CU1,A,B,S,M,2020-01-01"],
        "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                         "10,CY-CT-B1,Bike,100.00,R ,2020-01-01 00:00:00,"],
        "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
                              "ORD1,B1,1,20200105,20200110,20200115,100.00,1,100.00"]
                             + (["ORD2,B1,1,20200105,20200110"] if bad_sales else []),
        "erp_cust_az12": ["cid,bdate,gen", "NASCU1,1980-01-01,M"],
        "erp_loc_a101": ["cid,cntry", "CU-1,DE"],
        "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "CY_CT,Cycles,City,Yes"],
    }
    for table, lines in rows.items():
        _write(f"{scratch_dir}/{table}.csv", lines)
    return scratch_dir


def test_failed_load_keeps_previous_contents_and_raises(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    good = _raw_extracts(f"{scratch_dir}")
    warehouse.load_bronze(spark, store, good, "run1")
    before = store.current_versions("bronze")
    bad_dir = f"{scratch_dir}/bad"
    import os
    os.makedirs(bad_dir)
    _raw_extracts(bad_dir, bad_sales=True)
    with pytest.raises(warehouse.RefreshFailed) as failure:
        warehouse.load_bronze(spark, store, bad_dir, "run2")
    statuses = {o["table_name"]: o["status"] for o in failure.value.audit}
    assert statuses["crm_sales_details"] == "FAILED"
    assert all(statuses[t] == "OK" for t in RAW_TABLES if t != "crm_sales_details")
    after = store.current_versions("bronze")
    assert after["crm_sales_details"].version == before["crm_sales_details"].version
    assert after["crm_cust_info"].version != before["crm_cust_info"].version
    assert store.read("bronze", "crm_sales_details").count() == 1
    audit = store.read_audit().where(F.col("run_id") == "run2").where(F.col("status") == "FAILED").collect()
    assert len(audit) == 1 and "malformed" in audit[0].error


def test_refresh_twice_gives_same_tables(spark, scratch_dir):
    src = _raw_extracts(scratch_dir)
    store = TableStore(spark, f"{scratch_dir}/wh")
    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)
    first = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, store, src, as_of, loaded_at, "r1").collect())
    snap1 = {t: sorted(map(tuple, df.collect())) for t, df in warehouse.stored_gold(store).items()}
    second = sorted(tuple(r) for r in warehouse.refresh_warehouse(spark, store, src, as_of, loaded_at, "r2").collect())
    snap2 = {t: sorted(map(tuple, df.collect())) for t, df in warehouse.stored_gold(store).items()}
    assert len(snap1["fact_sales"]) == 1 and snap1["fact_sales"][0][0] == "ORD1"
    assert first == second and len(first) == 17
    assert snap1 == snap2
    assert spark.table("customer_report").count() == 1
    assert spark.table("bronze.crm_cust_info").count() == 1


def test_purge_leaves_current_contents_only(spark, scratch_dir):
    store, other = TableStore(spark, f"{scratch_dir}/wh"), TableStore(spark, f"{scratch_dir}/wh")
    other.full_refresh(spark.range(1), "gold", "dim_customers")
    for n in range(2, 12):
        store.full_refresh(spark.range(n), "gold", "dim_customers")
    store.write(spark.range(99), "gold", "dim_customers")  # written, never committed
    assert store.purge() == 10 and store.purge() == 0
    assert store.read("gold", "dim_customers").count() == 11
    # what another run has written is not this store's to remove
    held = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/wh/gold/dim_customers")
    assert held.count() == 12


def test_a_purging_refresh_holds_no_more_than_one_layer_twice(spark, scratch_dir, monkeypatch):
    store, held, commit = TableStore(spark, f"{scratch_dir}/wh"), [], TableStore.commit
    monkeypatch.setattr(TableStore, "commit", lambda self, written: (commit(self, written), held.append({p.split("/")[-3] for p in self.superseded()})))
    src, day = _raw_extracts(scratch_dir), dt.date(2025, 7, 1)
    for run in ("r1", "r2"):
        warehouse.refresh_warehouse(spark, store, src, day, dt.datetime(2025, 7, 1), run, purge=True)
    assert held == [set()] * 4 + [{"bronze"}, {"silver"}, {"gold"}, {"gold"}]
    assert store.superseded() == []


def test_shuffle_files_go_with_the_write_that_made_them(spark, scratch_dir):
    held = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = held()
    TableStore(spark, f"{scratch_dir}/wh").write(spark.range(1000).repartition(7, "id"), "gold", "numbers")
    for _ in range(50):  # files are removed shortly after the query
        if held() <= before:
            break
        time.sleep(0.1)
    assert held() <= before


def test_the_fact_is_not_shuffled_for_its_years(spark, scratch_dir, monkeypatch):
    plans, write = {}, TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, df, layer, table, *a, **k: (plans.update({table: df._jdf.queryExecution().optimizedPlan().toString()}), write(self, df, layer, table, *a, **k))[1])
    warehouse.refresh_warehouse(spark, TableStore(spark, f"{scratch_dir}/wh"), _raw_extracts(scratch_dir), dt.date(2025, 7, 1), dt.datetime(2025, 7, 1), "r1")
    assert "order_year" in plans["fact_sales"] and "Repartition" not in plans["fact_sales"] and "Rebalance" not in plans["fact_sales"]


def test_gold_commit_is_all_or_nothing(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    w = store.write(spark.range(3), "gold", "dim_customers")
    store.commit([w])
    assert store.read("gold", "dim_customers").count() == 3
    store.write(spark.range(5), "gold", "dim_customers")  # written, never committed
    assert store.read("gold", "dim_customers").count() == 3


def test_a_failing_gold_table_keeps_the_others_too(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, f"{scratch_dir}/wh")
    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)
    warehouse.refresh_warehouse(spark, store, _raw_extracts(scratch_dir), as_of, loaded_at, "r1")
    before = store.current_versions("gold")

    def broken(_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(warehouse.StarSchema, "dim_products", broken)
    with pytest.raises(warehouse.RefreshFailed):
        warehouse.build_gold(spark, store, "r2")
    assert store.current_versions("gold") == before


def test_published_names_answer_in_other_sessions(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)
    for run in ("r1", "r2"):
        warehouse.refresh_warehouse(spark, store, _raw_extracts(scratch_dir), as_of, loaded_at, run)
    other = spark.newSession()
    assert other.table("gold.fact_sales").columns == GOLD_SCHEMAS["fact_sales"].names
    assert other.table("silver.crm_sales_details").count() == 1
    columns = {(r.database_name, r.table_name, r.column_name): r for r in warehouse.column_dictionary(other).collect()}
    assert len({key[:2] for key in columns}) == 17
    end = columns["bronze", "crm_prd_info", "prd_end_dt"]
    assert (end.position, end.data_type, end.row_count, end.null_count) == (7, "timestamp_ntz", 1, 1)


def test_gate_keeps_the_star_schema_when_a_check_flags_rows(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/wh")
    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)
    source = _raw_extracts(scratch_dir)
    assert warehouse.refresh_if_clean(spark, store, source, as_of, loaded_at, "r1")
    before = store.current_versions("gold")
    # a made-up second row of the same customer
    _write(f"{scratch_dir}/erp_cust_az12.csv", ["cid,bdate,gen", "NASCU1,1980-01-01,M", "NASCU1,1980-01-01,F"])
    assert not warehouse.refresh_if_clean(spark, store, source, as_of, loaded_at, "r2")
    assert store.current_versions("gold") == before
    rows = {(r.layer, r.table_name): r.row_count for r in warehouse.stored_rows(store).collect()}
    assert len(rows) == 17 and rows["bronze", "erp_cust_az12"] == 2 and rows["report", "customer_report"] == 1
    totals = warehouse.load_times(store).where("table_name = 'total'").collect()
    assert {(r.run_id, r.layer, r.rows_loaded) for r in totals} == {("r1", "bronze", 6), ("r1", "silver", 6), ("r2", "bronze", 7), ("r2", "silver", 7)}


def test_silver_refreshes_are_independent(spark, scratch_dir):
    src = _raw_extracts(scratch_dir)
    store = TableStore(spark, f"{scratch_dir}/wh")
    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)
    warehouse.load_bronze(spark, store, src, "r1")
    warehouse.load_silver(spark, store, as_of, loaded_at, "r1")
    before = store.current_versions("silver")
    # a raw table whose committed contents no longer fit the cleaning job
    broken = spark.createDataFrame([("x",)], "cid string")
    store.full_refresh(broken, "bronze", "erp_loc_a101")
    with pytest.raises(warehouse.RefreshFailed) as failure:
        warehouse.load_silver(spark, store, as_of, loaded_at, "r2")
    statuses = {o["table_name"]: o["status"] for o in failure.value.audit}
    assert statuses["erp_loc_a101"] == "FAILED"
    assert sum(s == "OK" for s in statuses.values()) == 5
    after = store.current_versions("silver")
    assert after["erp_loc_a101"].version == before["erp_loc_a101"].version
    assert after["crm_cust_info"].version != before["crm_cust_info"].version
    assert store.read("silver", "erp_loc_a101").count() == 1


def test_a_later_delivery_ends_as_a_full_rebuild(spark, scratch_dir):
    # made-up rows for the test, the later ones after each bar: a late customer, new versions and a line
    rows = {
        "crm_cust_info": "1,CU1,A,Old,S,M,2020-01-01 | 1,CU1,A,New,S,M,2024-08-01 | 2,CU2,B,Late,M,F,",
        "crm_prd_info": "10,CY-CT-B1,Bike,100,R,2020-01-01,, | 11,CY-CT-B1,Bike 2,110,R,2024-08-01,,",
        "crm_sales_details": "O1,B1,2,20200105,20200110,20200115,100,1,100 | O2,B1,1,20240805,20240810,20240815,110,1,110",
        "erp_cust_az12": "NASCU1,1980-01-01,M",
        "erp_loc_a101": "CU-1,DE",
        "erp_px_cat_g1v2": "CY_CT,Cycles,City,Yes",
    }

    def frame(table, lines):
        names = RAW_SCHEMAS[table].names
        values = [[x or None for x in line.strip().split(",")[: len(names)]] for line in lines]
        return spark.createDataFrame(values, ", ".join(f"{n} string" for n in names))

    as_of, loaded_at = dt.date(2025, 7, 1), dt.datetime(2025, 7, 1)

    def build(name, tables):
        store = TableStore(spark, f"{scratch_dir}/{name}")
        warehouse.load_bronze_tables(store, RawTables(**tables), "1")
        warehouse.load_silver(spark, store, as_of, loaded_at, "1")
        warehouse.build_gold(spark, store, "1")
        return store

    def lines(store):
        found = warehouse.stored_star(store).lines(product=("product_name",), customer=("last_name",))
        return sorted((r.order_number, r.product_name, r.last_name) for r in found.collect())

    split = {t: text.split("|") for t, text in rows.items()}
    store = build("parts", {t: frame(t, x[:1]) for t, x in split.items()})
    assert lines(store) == [("O1", "Bike", None)]
    delivery = {t: frame(t, x[1:]) for t, x in split.items() if x[1:]}
    assert warehouse.apply_delivery(spark, store, delivery, "second", as_of, loaded_at, "2")
    assert lines(store) == [("O1", "Bike 2", "Late"), ("O2", "Bike 2", "New")]
    assert spark.table("silver.crm_sales_details").count() == 2
    before = [store.current_versions(layer) for layer in warehouse.LAYERS]
    assert not warehouse.apply_delivery(spark, store, delivery, "second", as_of, loaded_at, "3")
    assert [store.current_versions(layer) for layer in warehouse.LAYERS] == before
    assert lines(build("whole", {t: frame(t, x) for t, x in split.items()})) == lines(store)
