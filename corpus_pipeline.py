"""Prepare a corpus for training: five stages, each written as a table before the next reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm import benchmarks, languages, mixing, near_duplicates, personal_data
from sprocket.session import require_checkpoint_dir


#: Least share of a document's letters in a script that a known language uses.
IN_SCRIPT = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; the others get theirs as ``lang`` where it is missing.

    Languages are learned from the labelled documents; a text in a script that none of them
    uses is in no known language. Where nothing could be learned, only null texts and texts
    without a letter are dropped, and the others keep their null ``lang``. Rows without a
    ``doc_id`` are dropped too, as later stages could not tell them apart.
    """
    require_checkpoint_dir(spark)
    model = languages.learn(docs)
    if not model.languages:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = languages.identify(docs, model).where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("in_script") >= IN_SCRIPT))
    found = found.select("doc_id", F.col("lang_pred").alias("__lang")).dropDuplicates(["doc_id"])
    named = docs.join(found, "doc_id").withColumn("lang", F.coalesce("lang", "__lang"))
    return named.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each class of near duplicates."""
    require_checkpoint_dir(spark)
    kept = near_duplicates.similar_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmarks.find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each; this replaces a column of that name."""
    require_checkpoint_dir(spark)
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    docs = docs.drop("copies")
    return docs.join(taken, "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage is written to the checkpoint folder of the session and read back, so a lost
    executor costs at most the stage that runs.
    """
    place = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
