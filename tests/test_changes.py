"""Changes between two extracts, repeats included."""

from sprocket.operators.changes import store_changes

SCHEMA = "id long, name string"


def test_surplus_rows_are_added_or_removed(spark, scratch_dir):
    old = [(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "gone")]
    new = [(1, "a"), (2, None), (2, None), (3, "X"), (3, "x"), (5, None)] + [(6, "many")] * 25_000
    counts = store_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), f"{scratch_dir}/c")
    assert counts == (25_003, 2, 3)
    stored = spark.read.parquet(f"{scratch_dir}/c")
    assert stored.where("name = 'many'").count() == 25_000
    rest = stored.where("name IS NULL OR name != 'many'").collect()
    assert sorted(map(repr, map(tuple, rest))) == sorted(map(repr, [("removed", 1, "a"), ("removed", 4, "gone"), ("added", 2, None), ("added", 3, "X"), ("added", 5, None)]))


def test_equal_extracts_have_no_changes(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (None, None)], SCHEMA)
    assert store_changes(rows, rows, f"{scratch_dir}/same") == (0, 0, 2)
    assert store_changes(rows.limit(0), rows.limit(0), f"{scratch_dir}/none") == (0, 0, 0)
