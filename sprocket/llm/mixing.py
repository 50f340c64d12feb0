"""Mix sources of documents to target token counts by entropy balancing.

Of all mixes that meet the token constraint of every source, entropy balancing takes
the one closest to the corpus in relative entropy, each word counting the same. Its
convex dual has one multiplier for each source; a document's rate is the exponential
of its source's multiplier. Newton steps on the dual run side by side for all sources.

Rates are then rounded into whole copies by systematic sampling along the documents of
a source from the longest to the shortest, so a source misses its target by less than
its longest document. What is then missing or too much is made up by one copy more or
less of as many documents as needed, the longest that fit first, so that few change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Most copies of a document in the mix.
MOST = 3
WEIGHTS = (1, 2, 3)
_STEPS = 64
_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Size, target and rate of each source of ``sizes`` (``source``, ``size``).

    Sources in the order of their names, null last, take the weights in turn. Targets
    share the size of the corpus by weight and stop at ``most`` times the source's
    size; what is left over goes to the others by weight. The windows run over one row
    for each source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named, all_rows = W.orderBy(F.col("source").asc_nulls_last()), W.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    each = each.withColumn("weight", F.get(turn, (F.row_number().over(named) - 1) % len(weights)))
    # sources fill up in the order of limit to weight; a level is right if the next one stays below its limit
    fill = W.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(all_rows) - most * F.coalesce(F.sum("source_size").over(fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = rest / F.sum("weight").over(fill.rowsBetween(W.currentRow, W.unboundedFollowing))
    each = each.withColumn("level", F.when(level * F.col("weight") <= most * F.col("source_size"), level))
    each = each.withColumn("level", F.first("level", ignorenulls=True).over(fill.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    limit = (most * F.col("source_size")).cast("double")
    each = each.withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
    ratio = F.col("target") / F.col("source_size")
    # dual: source_size * exp(x) - target * x
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), F.lit(0.0), lambda x, _: x - 1 + ratio * F.exp(-x))
    rate = F.when(F.col("target") > 0, F.least(F.lit(float(most)), F.exp(dual))).otherwise(0.0)
    return each.select("source", "source_size", "target", rate.alias("rate"))


def _corrections(classes: DataFrame) -> DataFrame:
    """How many documents of each size class get one copy more or less, so that the source meets its target.

    ``classes`` has ``source``, ``size``, ``n``, ``target``, ``rate`` and ``ones``, the number of
    documents rounded up. Adds ``change``, 1 or -1, and ``changed``, the number of documents.

    Sizes are gone through from the longest, each taking as many documents as fit into what
    is left. One document too many may come closer to the target than all that fit; then it is
    the last. What a source keeps on the way is one mark for each time that sizes begin or cease
    to fit whole. What is left halves in between, so marks are few.
    """
    taken = F.sum(F.col("size") * (F.floor("rate") * F.col("n") + F.col("ones")))
    gaps = classes.groupBy("source").agg((F.first("target") - taken).alias("gap"))
    classes = classes.join(gaps, "source")
    free = F.when(F.col("gap") < 0, F.col("ones")).when(F.col("rate") > F.floor("rate"), F.col("n") - F.col("ones")).otherwise(F.lit(0))
    classes = classes.withColumn("free", free.cast("long"))

    mark = "struct<size: bigint, fit: bigint, whole: boolean>"
    start = F.struct(
        F.abs("gap").alias("left"), F.lit(False).alias("whole"), F.array().cast(f"array<{mark}>").alias("marks"),
        F.struct(F.abs("gap").alias("over"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("fit")).alias("last"),
    )

    def step(state: Column, each: Column) -> Column:
        size, free = each["size"], each["free"]
        fit = F.least(free, F.floor(state["left"] / size))
        whole, left = fit == free, state["left"] - fit * size
        now = F.array(F.struct(size.alias("size"), fit.alias("fit"), whole.alias("whole")).cast(mark))
        marks = F.when((whole != state["whole"]) | (~whole & (fit > 0)), F.concat(state["marks"], now)).otherwise(state["marks"])
        over = F.struct((size - left).alias("over"), size.alias("size"), (fit + 1).alias("fit"))
        last = F.when(~whole & (over["over"] < state["last"]["over"]), over).otherwise(state["last"])
        return F.struct(left.alias("left"), whole.alias("whole"), marks.alias("marks"), last.alias("last"))

    listed = classes.where("free > 0 AND size > 0").groupBy("source").agg(
        F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "free")), asc=False).alias("sizes"))
    plans = listed.select("source", F.aggregate("sizes", start, step).alias("plan"))

    mark_of = F.try_element_at(F.filter("plan.marks", lambda m: m["size"] >= F.col("size")), F.lit(-1))
    fits = F.when(mark_of["whole"], F.col("free")).when(mark_of["size"] == F.col("size"), mark_of["fit"]).otherwise(F.lit(0))
    closer = F.col("plan.last.over") < F.col("plan.left")
    changed = F.when(closer & (F.col("size") == F.col("plan.last.size")), F.col("plan.last.fit")).when(closer & (F.col("size") < F.col("plan.last.size")), F.lit(0)).otherwise(fits)
    changed = F.when((F.col("size") > 0) & (F.col("free") > 0), changed).otherwise(F.lit(0))
    return classes.join(plans, "source", "left").withColumn("changed", changed.cast("long")).withColumn("change", F.signum("gap").cast("long")).drop("gap", "free", "plan")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its source,
    ``taken`` (words, repeats counted) and ``copies``. The choice depends on the rows
    alone, so reruns agree. Texts without words, null ones too, have size 0; they get
    copies at the rate of their source. Rows without a source form a source.
    """
    # a key that is never null, in the order of the names
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("source")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)).cast("int").alias("bucket")
    sizes = docs.select("doc_id", source, word_count(F.col("text")).alias("size"), bucket).checkpoint()
    sources = source_targets(sizes, weights, most)

    # places of documents along their source, in three levels, so that no window holds all rows of a source
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    cells = sizes.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    classes = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    classes = classes.withColumn("before", earlier(W.partitionBy("source").orderBy(F.desc("size")))).join(sources, "source")
    upto = lambda place: F.floor(place * (F.col("rate") - F.floor("rate")) + 0.5)
    classes = classes.withColumn("ones", upto(F.col("before") + F.col("n")) - upto(F.col("before"))).checkpoint()
    classes = _corrections(classes).drop("n", "ones")
    cells = cells.withColumn("within", earlier(W.partitionBy("source", "size").orderBy("bucket"))).drop("n")

    placed = sizes.withColumn("own", F.row_number().over(W.partitionBy("source", "size", "bucket").orderBy("doc_id")))
    placed = placed.join(cells, ["source", "size", "bucket"]).join(classes, ["source", "size"])
    at = F.col("before") + F.col("within") + F.col("own")
    up = upto(at) - upto(at - 1)
    # place among the documents of the same size that were rounded up, or among the others
    ups = upto(at) - upto(F.col("before"))
    among = F.when(F.col("change") < 0, ups).otherwise(at - F.col("before") - ups)
    able = up == F.when(F.col("change") < 0, 1).otherwise(0)
    copies = F.floor("rate") + up + F.when(able & (among <= F.col("changed")), F.col("change")).otherwise(0)
    placed = placed.withColumn("copies", copies.cast("long"))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
