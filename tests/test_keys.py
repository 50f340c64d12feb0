"""Dense surrogate keys: 1..N in order, identical for any input partitioning."""

from pyspark.sql import functions as F

from sprocket.operators.keys import assign_surrogate_key


def test_keys_dense_ordered_and_partitioning_independent(spark):
    base = spark.range(0, 5000).select(
        ((F.col("id") * 7919) % 5003).alias("a"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.col("id") % 13).alias("b"),
    )
    order = [F.col("b").asc_nulls_first(), F.col("a").asc_nulls_first()]
    results = []
    for parts in (1, 3, 17):
        keyed = assign_surrogate_key(base.repartition(parts), order, "k", num_partitions=parts + 2)
        results.append(sorted((r.k, r.b, r.a) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    keys = [k for k, _, _ in results[0]]
    assert keys == list(range(1, 5001))
    expected = sorted(((r.b is not None, r.b, r.a) for r in base.collect()))
    assert [(b, a) for _, b, a in results[0]] == [(b, a) for _, b, a in expected]


def test_keys_on_identical_rows(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(0,)] * 3, "v int")
    keyed = assign_surrogate_key(df, [F.col("v").asc()], "k", num_partitions=4).collect()
    assert sorted((r.k, r.v) for r in keyed) == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 1), (7, 1), (8, 1)]


def test_keys_with_a_third_of_rows_identical(spark):
    hot = spark.range(0, 3000).select(F.lit(7).alias("v"), F.lit("same").alias("t"))
    rest = spark.range(0, 6000).select((F.col("id") % 500).alias("v"), F.col("id").cast("string").alias("t"))
    df = hot.unionByName(rest).repartition(5)
    keyed = assign_surrogate_key(df, [F.col("v").asc(), F.col("t").asc()], "k", num_partitions=6)
    rows = sorted((r.k, r.v, r.t) for r in keyed.collect())
    assert [k for k, _, _ in rows] == list(range(1, 9001))
    assert [(v, t) for _, v, t in rows] == sorted((r.v, r.t) for r in df.collect())
