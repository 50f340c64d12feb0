"""Document fingerprints by consistent weighted sampling.

A document is a bag of word shingles, weighted by how often each occurs. Each of
``size`` samples draws one (shingle, level) pair so that two documents draw the
same pair with a probability equal to their generalised Jaccard similarity, the
sum of the smaller weights over the sum of the larger ones.

A sample's gamma and uniform variates come from a fixed table that a hash of the
shingle looks up; the table is ordered by the value that a weight of 1 gives, so
for shingles that occur once the smallest hash has the smallest value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm import columnar as col

SIZE = 64
SHINGLE = 5
_BITS = 16


def _variates() -> tuple[np.ndarray, ...]:
    """Gamma(2, 1) variates r and c and a uniform b, ordered by c * exp(r * (b - 1)); and that value."""
    rng = np.random.default_rng(7)
    r, c, b = rng.gamma(2, 1, 1 << _BITS), rng.gamma(2, 1, 1 << _BITS), rng.random(1 << _BITS)
    value = c * np.exp(r * (b - 1))
    order = np.argsort(value)
    return r[order], c[order], b[order], value[order]


def fingerprints(data: np.ndarray, offsets: np.ndarray, size: int = SIZE, shingle: int = SHINGLE) -> np.ndarray:
    """A row of ``size`` 32-bit samples for each text; all zero where a text has no word."""
    starts, ends, firsts = col.words(data, offsets)
    rows, terms, counts = col.distinct(*col.shingles(col.span_hashes(data, starts, ends), firsts, shingle))
    out = np.zeros((len(offsets) - 1, size), np.uint32)
    if not len(rows):
        return out
    r, c, b, value = _TABLE
    places = np.flatnonzero(np.diff(rows, prepend=-1))
    heavy = np.flatnonzero(counts > 1)
    weight = np.log(counts[heavy])
    terms = col.mixed(terms)
    odd = np.random.default_rng(11).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for k in range(size):
        drawn = terms * odd[k]
        if len(heavy):
            own = drawn[heavy]
            at = (own >> np.uint64(64 - _BITS)).astype(np.int64)
            level = np.floor(weight / r[at] + b[at])
            rank = np.searchsorted(value, c[at] * np.exp(r[at] * (b[at] - level - 1)))
            raised = np.minimum(rank, (1 << _BITS) - 1).astype(np.uint64) << np.uint64(64 - _BITS) | col.mixed(own + level.astype(np.uint64)) >> np.uint64(_BITS)
            drawn[heavy] = np.where(level > 0, raised, own)
        least = np.minimum.reduceat(drawn, places)
        out[rows[places], k] = (col.mixed(least) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return out


_TABLE = _variates()


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal samples; 1 for two texts without words."""
    return (left == right).mean(axis=1)


def fingerprint_documents(docs: DataFrame, size: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every text.

    A null or empty text, or one of spaces only, has the fingerprint of zeros. A text
    of fewer words than a shingle counts as one shingle. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            prints = fingerprints(part.data, part.offsets, size, shingle)
            yield pa.record_batch([part.batch.column("doc_id"), pa.array([x.tobytes().hex() for x in prints], pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _range_of(value: Column, bounds: list[int], before: int = 0) -> Column:
    """How many of the sorted bounds a value has reached, found by halving them."""
    if not bounds:
        return F.lit(before)
    middle = len(bounds) // 2
    return F.when(value < bounds[middle], _range_of(value, bounds[:middle], before)).otherwise(_range_of(value, bounds[middle + 1 :], before + middle + 1))


def with_following(spark: SparkSession, docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``part``, ``doc_id``, ``text`` and ``extra`` so that each part holds a range of ids and the row after it.

    Ids are cut into ranges of about equal row counts. The first row of a range also
    goes to the range before it, as its row with ``extra`` set; the very first row
    goes to the last range. Only one id for each range passes through the driver.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.25 / parts)))
    placed = docs.select(_range_of(F.col("doc_id"), [int(x) for x in cuts]).alias("part"), "doc_id", "text")
    firsts = [tuple(r) for r in placed.groupBy("part").agg(F.min("doc_id")).orderBy("part").collect()]
    if not firsts:
        return placed.withColumn("extra", F.lit(False))
    before = spark.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "doc_id long, part int")
    again = docs.join(F.broadcast(before), "doc_id").select("part", "doc_id", "text", F.lit(True).alias("extra"))
    return placed.withColumn("extra", F.lit(False)).unionByName(again)


def compare_edited(spark: SparkSession, docs: DataFrame, size: int = SIZE, shingle: int = SHINGLE) -> DataFrame:
    """How well fingerprints hold up when the last quarter of each text is replaced.

    The edited text loses its last ``n_chars // 4`` code points and gains as many (or
    all) from the start of the next document by ascending id; the last document is
    followed by the first. One row per document: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited and to the next text. Null texts count
    as empty. Rows without an id are left out.
    """

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """(id, text, next text) in order; rows of several parts may follow each other."""
        held = None
        for batch in batches:
            for part, doc_id, text, extra in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if held is not None and held[0] == part:
                    yield held[1], held[2], text or ""
                held = None if extra else (part, doc_id, text or "")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], 0
        for row in pairs(batches):
            held.append(row)
            room += len(row[1])
            if room > 2 << 20 or len(held) >= 8192:
                yield compared(held)
                held, room = [], 0
        if held:
            yield compared(held)

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        edited = [(a[: len(a) - len(a) // 4] + b[: len(a) // 4]).encode() for _, a, b in rows]
        own = fingerprints(*col.flat(pa.array([a for _, a, _ in rows], pa.large_string())), size, shingle)
        other = fingerprints(*col.flat(pa.array(edited, pa.large_binary())), size, shingle)
        # the next text is the next row's, but for the last row and the last of a part
        following = np.vstack([own[1:], own[:1]])
        odd = [i for i, row in enumerate(rows) if i + 1 == len(rows) or rows[i + 1][1] is not row[2]]
        following[odd] = fingerprints(*col.flat(pa.array([rows[i][2] for i in odd], pa.large_string())), size, shingle)
        return pa.record_batch([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in edited]),
            pa.array([x.tobytes().hex() for x in own]), pa.array([x.tobytes().hex() for x in other]),
            pa.array(likeness(own, other)), pa.array(likeness(own, following)),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    placed = with_following(spark, docs)
    ordered = placed.repartition("part").sortWithinPartitions("part", "extra", "doc_id")
    return ordered.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
