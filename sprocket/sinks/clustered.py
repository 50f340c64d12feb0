"""A table stored so that the rows of one key, for either of two keys, lie in few files.

The rows are cut into slices of about equal size along the first key, and each slice into
files along the second. With ``n`` files, a value of either key is then found in some
``sqrt(n)`` of them. An index beside the files, with the smallest and the largest key of each,
tells a reader which ones to open.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES = 256
#: A file holds no more rows than this, however frequent its keys are.
ROWS_PER_FILE = 20_000_000
INDEX = "_files"  # readers of the folder pass over names that begin with an underscore


def write_clustered(df: DataFrame, path: str, first: str, second: str, files: int = FILES) -> None:
    """Store ``df`` in about ``files`` files at ``path``, clustered by two integer keys, with their index.

    Rows without the first key are spread over all slices. ``df`` is read several times: to
    find the bounds of the slices and of the files, and to be written.
    """
    slices = math.isqrt(files)
    # one bound for each slice but the last
    bounds = df.where(F.col(first).isNotNull()).agg(F.percentile_approx(first, [i / slices for i in range(1, slices)])).first()[0] or []
    place = sum(((F.col(first) > bound).cast("int") for bound in sorted(set(bounds))), F.lit(0))
    anywhere = F.pmod(F.xxhash64(*df.columns), F.lit(slices)).cast("int")
    ranged = df.withColumn("__slice", F.coalesce(place, anywhere)).repartitionByRange(files, "__slice", F.col(second).asc_nulls_first(), F.xxhash64(*df.columns))
    ranged.drop("__slice").write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    keys = [f(key).alias(f"{name}_{key}") for key in (first, second) for name, f in (("min", F.min), ("max", F.max))]
    stored = df.sparkSession.read.parquet(path).select("*", F.col("_metadata.file_name").alias("data_file"))
    stored.groupBy("data_file").agg(F.count(F.lit(1)).alias("line_count"), *keys).coalesce(1).write.parquet(f"{path}/{INDEX}")


def file_index(spark: SparkSession, path: str) -> DataFrame:
    """``data_file``, ``line_count`` and the smallest and largest of both keys of every file."""
    return spark.read.parquet(f"{path}/{INDEX}")


def read_key(spark: SparkSession, path: str, key: str, value: int) -> DataFrame:
    """The rows with one value of a key; only files that may hold it are opened."""
    files = file_index(spark, path).where(F.lit(value).between(F.col(f"min_{key}"), F.col(f"max_{key}"))).select("data_file").collect()
    names = [f"{path}/{f.data_file}" for f in files]
    stored = spark.read.parquet(*names) if names else spark.read.parquet(path).limit(0)
    return stored.where(F.col(key) == value)
