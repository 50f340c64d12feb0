"""Documents that a table holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_each(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``text`` of every document once, and the ids that had several rows with their number ``n``.

    Of several texts with one id, the smallest stays. Rows without an id are left out. Only
    repeated rows are gathered by id; where there are none, the texts are not moved.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    again = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    if again.head(1):
        ids = again.select("doc_id")
        once = docs.join(ids, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        docs = docs.join(ids, "doc_id", "left_anti").unionByName(once)
    return docs, again
