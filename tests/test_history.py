"""Customer history, daily orders, distinct customers by period, duplicates and elasticity."""

import datetime as dt
import math
from decimal import Decimal as D

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sprocket import jobs
from sprocket.operators import distinct_counts, frequent_sequences
from sprocket.operators.similar_texts import group_similar, similar_pairs
from sprocket.plans import analytics, history, insights
from sprocket.sinks import clustered
from sprocket.sources.schemas import RAW_SCHEMAS

DAY = dt.date


def test_history_keeps_one_interval_for_each_change(spark):
    # made-up customer versions
    rows = [
        (1, "CU1", " Ann", "Lee", "S", "F", DAY(2020, 1, 1)), (1, "CU1", "Ann ", "Lee", "s", " f", DAY(2020, 3, 1)),
        (1, "CU1", "Ann", "Moss", "M", "F", DAY(2021, 5, 9)), (1, "CU1", "Ann", "Zorn", "M", "F", DAY(2021, 5, 9)),
        (1, "CU1", "Ann", "Lee", "S", "F", DAY(2022, 1, 1)), (1, "CU1", "Ann", "Undated", "S", "F", None),
        (2, "CU2", "Bo", None, "S", None, None), (2, "CU2", "Bo", "Ray", "S", None, None), (None, "CU3", "No", "Id", "S", "M", DAY(2020, 1, 1)),
    ]
    out = history.customer_history(spark.createDataFrame(rows * 2, RAW_SCHEMAS["crm_cust_info"])).orderBy("customer_id", "valid_from")
    assert [(r.customer_id, r.first_name, r.last_name, r.valid_from, r.valid_to) for r in out.collect()] == [
        (1, "Ann", "Lee", DAY(2020, 1, 1), DAY(2021, 5, 8)), (1, "Ann", "Moss", DAY(2021, 5, 9), DAY(2021, 12, 31)),
        (1, "Ann", "Lee", DAY(2022, 1, 1), None), (2, "Bo", None, None, None)]


def test_latest_history_is_the_cleaned_customer(spark, data_dir):
    folder = f"{data_dir}/odd"
    latest = jobs.customer_history(spark, folder).where("valid_to IS NULL").drop("valid_from", "valid_to")
    cleaned = jobs.clean_customers(spark, folder).where("cst_id IS NOT NULL").select("cst_id", *history.HISTORY_COLUMNS.values())
    assert sorted(map(str, map(tuple, latest.collect()))) == sorted(map(str, map(tuple, cleaned.collect())))


def test_distinct_items_of_any_period_come_from_daily_summaries(spark, scratch_dir):
    day = F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 90).cast("int"))
    lines = spark.range(60000).select(day.alias("day"), (F.col("id") * 7919 % 13000).alias("item"))
    path = f"{scratch_dir}/days"
    distinct_counts.add_days(lines.where("day < '2023-03-01'"), "day", "item", path)
    distinct_counts.add_days(lines.where("day >= '2023-02-20'"), "day", "item", path)  # some days once more
    summaries = spark.read.parquet(path)
    for r in distinct_counts.distinct_by_month_range(summaries).collect():
        held = lines.where(F.trunc("day", "month").between(r.first_month, r.last_month)).agg(F.count_distinct("item")).first()[0]
        assert abs(r["items"] - held) <= 0.05 * held
    one = distinct_counts.distinct_between(summaries, DAY(2023, 1, 10), DAY(2023, 1, 12)).first()[0]
    held = lines.where(F.col("day").between(DAY(2023, 1, 10), DAY(2023, 1, 12))).agg(F.count_distinct("item")).first()[0]
    assert abs(one - held) <= 0.05 * held
    assert distinct_counts.distinct_between(summaries, DAY(1999, 1, 1), DAY(1999, 1, 2)).first()[0] == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_no_similar_pair_is_missed(spark):
    rng = np.random.default_rng(4)
    texts = sorted({"".join(rng.choice(list("abcé "), rng.integers(0, 9))) for _ in range(400)} | {"x" * 500, "x" * 499 + "yz"})
    found = similar_pairs(spark.createDataFrame([(1, x) for x in texts], "block int, text string"), "block", "text")
    expected = {(a, b) for a in texts for b in texts if a < b and abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2}
    assert {tuple(sorted((r.a, r.b))) for r in found.collect()} == expected
    assert found.count() == len(expected) > 500


def test_groups_need_a_common_block(spark):
    rows = [(1, "d1", "ann lee"), (2, "d1", "an lee"), (2, "d2", "an lee"), (3, "d2", "an li"), (4, "d3", "ann lee"), (5, "d3", "ann lee"), (6, None, "ann lee"), (7, "d1", None)]
    out = group_similar(spark.createDataFrame(rows, "id long, born string, name string"), "id", "born", "name")
    assert sorted(map(tuple, out.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]


def test_duplicates_leave_out_customers_without_a_name(spark):
    customers = [(1, "A", "Ann", "Lee"), (2, "B", "ANN", "Le"), (3, "C", "Ann", None), (4, "D", "", "Lee"), (None, "A", "Ann", "Lee")]
    customers = spark.createDataFrame(customers, "cst_id long, cst_key string, cst_firstname string, cst_lastname string")
    births = spark.createDataFrame([(k, DAY(1990, 1, 1)) for k in "ABCDA"], "cid string, bdate date")
    assert sorted(map(tuple, insights.duplicate_customers(customers, births).collect())) == [(1, 1, 2), (2, 1, 2)]


def test_elasticity_equals_least_squares(spark):
    rng = np.random.default_rng(2)
    rows = [("A", D(int(p)), int(max(1, 900 / p * rng.uniform(0.5, 1.5)))) for p in rng.integers(1, 60, 200)] + [("B", D(7), 3), ("B", D(7), 9)]
    out = {r.product_number: r for r in analytics.price_elasticity(spark.createDataFrame(rows, "p string, price decimal(10,2), units int"), "p", "price", "units").collect()}
    x, y = zip(*[(math.log(p), math.log(u)) for name, p, u in rows if name == "A"])
    assert math.isclose(out["A"].elasticity, np.polyfit(x, y, 1)[0], rel_tol=1e-9)
    assert (out["A"].line_count, out["B"].line_count, out["B"].price_count, out["B"].elasticity) == (200, 2, 1, None)


def test_frequent_sequences_equal_a_search_over_all(spark):
    rng = np.random.default_rng(8)
    # made-up lines: eight products in three categories, one product in two of them
    products = [(f"P{i}", "ABC"[i % 3]) for i in range(8)] + [("P0", "B"), ("P9", None)]
    lines = [(int(rng.integers(1, 21)), DAY(2024, 1, 1) + dt.timedelta(int(rng.integers(0, 9))), f"P{rng.integers(0, 11)}") for _ in range(110)]
    frames = (
        spark.createDataFrame(lines + lines[:9] + [(1, None, "P1"), (99, DAY(2024, 1, 1), "P1")], "sls_cust_id long, sls_order_dt date, sls_prd_key string"),
        spark.createDataFrame(products, "prd_key string, cat_id string"), spark.createDataFrame([(i,) for i in range(30)], "cst_id long"))
    out = {r.sequence: (r.length, r.customers) for r in insights.frequent_purchase_sequences(*frames, percent=35).collect()}
    days = {}
    for customer, day, product in lines:
        for category in {c for p, c in products if p == product and c}:
            days.setdefault(customer, {}).setdefault(day, set()).add(category)

    def follows(bought, wanted):
        at = None
        for category in wanted:
            at = min((d for d, held in bought.items() if category in held and (at is None or d > at)), default=None)
            if at is None:
                return False
        return True

    expected, ways = {}, ["A", "B", "C"]
    while ways:
        ways = [w + c for w in ways for c in "ABC"]
        counts = {w: sum(follows(bought, w) for bought in days.values()) for w in ways}
        ways = [w for w in ways if counts[w] * 100 >= 35 * len(days)]
        expected |= {">".join(w): (len(w), counts[w]) for w in ways}
    assert out == expected and len(out) > 5


def test_tasks_hand_on_counts_of_followers_only():
    # made-up histories, more days than are taken at once
    rows = [[["A"], ["B", "C"], ["A"]], [["B"], ["A"]], [["A", "B"]], []] * 40_000
    batch = pa.record_batch([pa.array(rows, pa.list_(pa.list_(pa.string())))], ["days"])
    out = [b.to_pylist() for b in frequent_sequences._counter(["A", "B"], [(0,), (1,)], [[0, 1], [0, 1]])(iter([batch, batch]))]
    assert out == [[{"place": 0, "item": 0, "followers": 80_000}, {"place": 0, "item": 1, "followers": 80_000}, {"place": 1, "item": 0, "followers": 160_000}]]


def test_lookups_open_few_files(spark, scratch_dir):
    path = f"{scratch_dir}/lines"
    lines = spark.range(20000).select(
        F.when(F.col("id") % 11 > 0, F.col("id") * 31 % 700).alias("customer"), F.when(F.col("id") % 3 > 0, F.col("id") * 17 % 300).otherwise(7).alias("product"), "id")
    clustered.write_clustered(lines, path, "customer", "product", files=64)
    index = clustered.file_index(spark, path).collect()
    assert sum(r.line_count for r in index) == spark.read.parquet(path).count() == 20000 and len(index) >= 60
    # product 7 holds a third of the lines and so fills as many files
    for key, value, share in (("customer", 7, 4), ("customer", 299, 4), ("product", 151, 4), ("product", 299, 4), ("product", 7, 2)):
        found = clustered.read_key(spark, path, key, value)
        assert found.count() == lines.where(F.col(key) == value).count() > 0
        assert len(found.inputFiles()) <= len(index) / share
    assert clustered.read_key(spark, path, "customer", 10**6).count() == 0
