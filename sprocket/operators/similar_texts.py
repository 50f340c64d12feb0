"""Find short texts, such as names, that differ by a few typed characters, and group them.

If one text becomes another by ``d`` edits, and one of them is cut into ``d + 1`` pieces, at
least one piece is untouched and stands in the other text, moved by ``d`` places at most. So
texts meet on such pieces, and the exact edit distance is only taken where they do. Nothing is
lost by this, and texts that have nothing in common never meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.operators.components import connected


def _pieces(text: Column, size: Column, edits: int, moved: int) -> Column:
    """Hashes of what stands in ``text`` where a text of ``size`` characters has its pieces, moved by up to ``moved`` places."""
    found = []
    for i in range(edits + 1):
        start, end = F.floor(size * i / (edits + 1)), F.floor(size * (i + 1) / (edits + 1))
        for by in range(-moved, moved + 1):
            piece = F.substr(text, (start + by + 1).cast("int"), (end - start).cast("int"))
            inside = (start + by >= 0) & (end + by <= F.length(text))
            found.append(F.when(inside, F.xxhash64(size.cast("int"), F.lit(i), piece)))
    return F.array_compact(F.array(*found))


def similar_pairs(df: DataFrame, block: str, text: str, edits: int = 2) -> DataFrame:
    """``block`` and the texts ``a`` and ``b`` of every two different texts of a block within ``edits`` insertions, deletions or replacements."""
    texts = df.select(F.col(block).alias("block"), F.col(text).alias("text")).where("block IS NOT NULL AND text IS NOT NULL").distinct()
    size = F.length("text")
    own = texts.select("block", F.col("text").alias("a"), F.explode(_pieces(F.col("text"), size, edits, 0)).alias("piece"))
    # each text looks for those that are as long or shorter
    shorter = F.array_distinct(F.flatten(F.array(*[_pieces(F.col("text"), size - less, edits, edits) for less in range(edits + 1)])))
    sought = texts.select("block", F.col("text").alias("b"), F.explode(shorter).alias("piece"))
    near = own.join(sought, ["block", "piece"]).where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", edits) >= 0))
    return near.select(F.col("block").alias(block), F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_similar(df: DataFrame, item: str, block: str, text: str, edits: int = 2) -> DataFrame:
    """``item``, ``group_id`` (its smallest item) and ``group_size`` of all items in groups of two or more.

    Items are alike if they share a block and their texts differ by ``edits`` at most; items
    connected through others form a group. An item may have rows in several blocks. Items
    with equal texts are linked to the smallest of them, so a text that many share is compared once.
    """
    rows = df.where(F.col(block).isNotNull() & F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(block).alias("block"), F.col(text).alias("text"))
    firsts = rows.groupBy("block", "text").agg(F.min("item").alias("first"))
    first = lambda name: firsts.select("block", F.col("text").alias(name), F.col("first").alias(f"first_{name}"))
    pairs = similar_pairs(firsts, "block", "text", edits).join(first("a"), ["block", "a"]).join(first("b"), ["block", "b"])
    # grouped by a struct, the firsts are not yet dealt out as this join needs them, so a frequent text can be split
    same = rows.join(rows.groupBy(F.struct("block", "text").alias("k")).agg(F.min("item").alias("first")).select("k.*", "first"), ["block", "text"])
    edges = pairs.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).unionByName(same.select(F.col("item").alias("a"), F.col("first").alias("b")))
    members = connected(edges).select(F.col("node").alias("item"), F.col("component").alias("group_id"))
    members = members.unionByName(members.select(F.col("group_id").alias("item"), "group_id").distinct())
    sizes = members.groupBy(F.struct("group_id").alias("k")).agg(F.count(F.lit(1)).alias("group_size")).select("k.group_id", "group_size")
    return members.join(sizes, "group_id").select(F.col("item").alias(item), "group_id", "group_size")
