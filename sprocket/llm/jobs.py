"""Corpus jobs: each applies one operator to a whole table of a folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm import benchmarks, fingerprints, languages, licenses, mixing, near_duplicates, personal_data, phrases, shared_lines, substrings, target_resampling, url_filters
from sprocket.session import require_checkpoint_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    require_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rules and by trust spread over the link graph."""
    return url_filters.judge_pages(_read(spark, folder, "pages"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the best window."""
    return benchmarks.find_benchmark_items(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that also start elsewhere."""
    out = substrings.remove_repeated_substrings(_read(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document so that every source meets its target."""
    return mixing.mix_sources(_read(spark, folder, "documents"))


def remove_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without phrases that occur earlier in the corpus."""
    out = phrases.remove_repeated_phrases(_read(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document, and its number of links."""
    return near_duplicates.similar_documents(_read(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    return languages.identify_held_out(_read(spark, folder, "documents"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data.find_personal_data(_read(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edited(spark, _read(spark, folder, "documents"))


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    return target_resampling.resample(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that several documents share."""
    out = shared_lines.drop_shared_lines(_read(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
