"""Streaming jobs: equal to the batch results, and restartable without double counting."""

import datetime as dt
import os
import shutil
from collections import defaultdict
from decimal import Decimal

from compare import normalized_rows
from sprocket.plans.silver import clean_sales_lines
from sprocket.sinks.tables import TableStore
from sprocket.sources.raw import read_raw_table
from sprocket.streaming import sales as sales_stream
from sprocket.streaming import spells as spells_stream


def _split_sales(spark, data_dir, target, parts):
    raw = read_raw_table(spark, f"{data_dir}/sf0.001", "crm_sales_details")
    raw.repartition(parts).write.parquet(f"{target}/all")
    files = sorted(p for p in os.listdir(f"{target}/all") if p.endswith(".parquet"))
    return raw, [f"{target}/all/{f}" for f in files]


def test_stream_to_silver_restarts_without_loss_or_duplicates(spark, data_dir, scratch_dir):
    raw, files = _split_sales(spark, data_dir, scratch_dir, 4)
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for f in files[:2]:
        shutil.copy(f, source)
    sales_stream.stream_sales_to_silver(spark, source, out, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, source)
    result = sales_stream.stream_sales_to_silver(spark, source, out, ckpt, max_files_per_trigger=1)
    expected = clean_sales_lines(raw).select(*sales_stream.CLEAN_SALES_COLUMNS)
    assert normalized_rows(result.collect()) == normalized_rows(expected.collect())


def test_monthly_totals_restart_and_late_lines(spark, data_dir, scratch_dir):
    raw, files = _split_sales(spark, data_dir, scratch_dir, 3)
    source = f"{scratch_dir}/landing"
    os.makedirs(source)
    store, ckpt = TableStore(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/ckpt"
    shutil.copy(files[0], source)
    sales_stream.stream_monthly_sales(spark, source, store, ckpt)
    for f in files[1:]:
        shutil.copy(f, source)
    result = sales_stream.stream_monthly_sales(spark, source, store, ckpt, max_files_per_trigger=1)
    expected = sales_stream.monthly_totals(clean_sales_lines(raw))
    assert normalized_rows(result.collect()) == normalized_rows(expected.collect())


def _spells(lines):
    """The spells of cleaned lines, found by walking along each customer's days."""
    of = defaultdict(list)
    for r in lines:
        if r.sls_cust_id is not None and r.sls_order_dt is not None:
            of[r.sls_cust_id].append(r)
    out = []
    for customer, rows in of.items():
        rows.sort(key=lambda r: r.sls_order_dt)
        spell = []
        for r in [*rows, None]:
            if spell and (r is None or (r.sls_order_dt - spell[-1].sls_order_dt).days > 30):
                sales = [x.sls_sales for x in spell if x.sls_sales is not None]
                out.append((customer, spell[0].sls_order_dt, spell[-1].sls_order_dt, len({x.sls_ord_num for x in spell} - {None}), len(spell), sum(sales) if sales else None))
                spell = []
            spell.append(r)
    return out


def test_buying_spells_are_corrected_by_late_lines_after_a_restart(spark, data_dir, scratch_dir):
    raw, files = _split_sales(spark, data_dir, scratch_dir, 3)
    source, root, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/spells", f"{scratch_dir}/ckpt"
    os.makedirs(source)
    shutil.copy(files[0], source)
    spells_stream.stream_buying_spells(spark, source, root, ckpt)
    for f in files[1:]:
        shutil.copy(f, source)
    result = spells_stream.stream_buying_spells(spark, source, root, ckpt)
    assert normalized_rows(result.collect()) == normalized_rows(_spells(clean_sales_lines(raw).collect()))
    late = {r.batch_id: r.late_lines for r in spells_stream.late_lines(spark, root).collect()}
    assert late[0] == 0 < late[1]


def test_a_repeated_batch_counts_once(spark, scratch_dir):
    # made-up lines: the second batch fills the gap between two spells
    schema = "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales decimal(10,2)"
    batch = lambda *days: spark.createDataFrame([(f"O{d}", 1, dt.date(2024, 1, 1) + dt.timedelta(d), Decimal(5)) for d in days], schema)
    root = f"{scratch_dir}/spells"
    spells_stream.prepare(spark, root)
    spells_stream.add_batch(batch(0, 60), 0, root)
    assert spells_stream.published_spells(spark, root).count() == 2
    for _ in range(2):
        spells_stream.add_batch(batch(30), 1, root)
    assert [tuple(r) for r in spells_stream.published_spells(spark, root).collect()] == [(1, dt.date(2024, 1, 1), dt.date(2024, 3, 1), 3, 3, Decimal("15.00"))]
