"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

MinHash signatures are cut into bands; documents that agree in a whole band meet in a
bucket. The numbers of bands and rows follow from the recall wanted at the threshold.
In each bucket, the full n-gram sets of all members are compared. Documents with equal
sets are represented by one of them, buckets with the same members are compared once,
and what leaves a bucket is a count of links for each member and enough links to hold
its groups together, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col
from sprocket.llm.rows import one_row_each
from sprocket.operators.components import connected

THRESHOLD = 0.8
SHINGLE = 5
RECALL = 0.9995
#: Most hashes in a signature.
HASHES = 64
#: A bucket with more members than this is compared in blocks of about this many.
BLOCK = 4000


def bands_and_rows(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The most rows a band can have, and as many bands as find a pair at the threshold with the recall."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _sets(part: col.Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct n-grams of every text."""
    starts, ends, firsts = col.words(part.data, part.offsets)
    return col.distinct(*col.shingles(col.span_hashes(part.data, starts, ends), firsts, size))[:2]


def sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``same`` (a hash of the n-gram set), ``grams`` (their number) and ``bands`` (a hash of each)."""
    odd = np.random.default_rng(5).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            row, terms = _sets(part, size)
            terms = col.mixed(terms)
            n = part.batch.num_rows
            at = np.flatnonzero(np.diff(row, prepend=-1))
            found, keys = row[at], np.zeros((n, bands), np.uint64)
            same = np.zeros((n, 2), np.uint64)
            if len(at):
                same[found] = np.stack([np.add.reduceat(terms, at), np.bitwise_xor.reduceat(col.mixed(terms, 1), at)], 1)
                for band in range(bands):
                    own = np.full(len(at), band, np.uint64)
                    for k in range(band * rows, band * rows + rows):
                        own = col.mixed(own * np.uint64(31) + np.minimum.reduceat(terms * odd[k], at))
                    keys[found, band] = own
            grams = np.bincount(row, minlength=n)
            offsets = np.concatenate([[0], np.cumsum(np.where(grams > 0, bands, 0))])
            yield pa.record_batch([
                part.batch.column("doc_id"), pa.array([x.tobytes() for x in same], pa.binary()), pa.array(grams),
                col.listed(keys[grams > 0].ravel().view(np.int64), offsets),
            ], ["doc_id", "same", "grams", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, same binary, grams long, bands array<long>")


def compare(sets: list[np.ndarray], groups: list[np.ndarray], own: int, side: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each member of a bucket with the members after it that it is linked to.

    Pairs that also meet in a bucket with a smaller number are left to that one. ``side`` is 2
    where all pairs count; members with 0 and 1 are only compared across.
    """
    n = len(sets)
    sizes = np.array([len(x) for x in sets])
    member = np.repeat(np.arange(n), sizes)
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    member, gram = member[shared[gram]], (np.cumsum(shared) - 1)[gram[shared[gram]]]
    width = int(shared.sum())
    smaller = np.array([x for g in groups for x in g if x < own])
    holder = np.repeat(np.arange(n), [sum(x < own for x in g) for g in groups])
    met_ids, met = np.unique(smaller, return_inverse=True)
    step, columns = max(1, min(n, 4_000_000 // n)), max(64, 8_000_000 // n)
    order = np.argsort(gram, kind="stable")
    member, gram = member[order], gram[order]

    def products(rows: slice, who: np.ndarray, what: np.ndarray, total: int) -> np.ndarray:
        """How many values the members in ``rows`` share with each member; ``what`` is sorted."""
        out = np.zeros((rows.stop - rows.start, n), np.float32)
        for begin in range(0, total, columns):
            a, b = np.searchsorted(what, [begin, begin + columns])
            has = np.zeros((n, min(columns, total - begin)), np.float32)
            has[who[a:b], what[a:b] - begin] = 1
            out += has[rows] @ has.T
        return out

    by_met = np.argsort(met, kind="stable")
    for begin in range(0, n, step):
        rows = slice(begin, min(begin + step, n))
        both = products(rows, member, gram, width)
        linked = both * (1 + threshold) >= threshold * (sizes[rows, None] + sizes[None]) - 1e-3
        linked &= np.arange(n)[None] > np.arange(rows.start, rows.stop)[:, None]
        if len(met_ids):
            linked &= products(rows, holder[by_met], met[by_met], len(met_ids)) == 0
        linked &= (side[rows, None] != side[None]) | (side[None] == 2)
        for i in np.flatnonzero(linked.any(1)):
            yield begin + int(i), np.flatnonzero(linked[i])


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_grams`` of every document.

    ``n_links`` counts the other documents whose sets of ``size`` consecutive words have a
    Jaccard similarity of ``threshold`` or more. Documents linked directly or through
    others share a ``class_id``, the smallest id among them. A text of fewer words is one
    n-gram; texts without words, null ones too, are alike. Rows with one id are one document,
    with the smallest of their texts, and give one row. Rows without an id are left out.
    """
    docs, _ = one_row_each(docs)
    found = sketches(docs, size, *bands_and_rows(threshold, recall)).checkpoint()
    classes = found.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    alike = found.select("doc_id", "same", "grams").join(classes, "same").select("doc_id", "first_id", "copies", "grams")
    once = found.join(classes, "same").where("doc_id = first_id")

    banded = once.select("doc_id", "copies", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("bucket")).where("n > 1")
    members = banded.join(buckets, "band").groupBy("doc_id").agg(
        F.first("copies").alias("copies"), F.sort_array(F.collect_set(F.struct("bucket", "n"))).alias("buckets"))

    schema = "bucket long, part long, side int, doc_id long, copies long, buckets array<long>, grams binary"

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each bucket of a document, or for each pair of blocks of a large bucket that it belongs to."""
        for part in col.slices(batches, limit=1 << 20):
            row, terms = _sets(part, size)
            raw = np.ascontiguousarray(terms.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()
            at = col.by_row(row, part.batch.num_rows) * 6
            ids, copies = part.batch.column("doc_id").to_pylist(), part.batch.column("copies").to_pylist()
            rows = []
            for i, own in enumerate(part.batch.column("buckets").to_pylist()):
                numbers, grams = [x["bucket"] for x in own], raw[at[i] : at[i + 1]]
                for x in own:
                    blocks = -(-x["n"] // block)
                    mine = int(col.mixed(np.array([ids[i]], np.int64).view(np.uint64))[0] % np.uint64(blocks))
                    for other in range(blocks):
                        low, high = min(mine, other), max(mine, other)
                        rows.append((x["bucket"], low * blocks + high, 2 if low == high else int(mine == high), ids[i], copies[i], numbers, grams))
                        if len(rows) >= 4096:
                            yield batch_of(rows)
                            rows = []
            if rows:
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["bucket", "part", "side", "doc_id", "copies", "buckets", "grams"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by bucket; gives (document, null, links) and (document, document, 0)."""
        held, key = [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != key:
                    if len(held) > 1:
                        yield from verified(held)
                    held, key = [], row[:2]
                held.append(row)
        if len(held) > 1:
            yield from verified(held)

    def verified(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, copies = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
        sets = []
        for r in rows:
            wide = np.zeros((len(r[6]) // 6, 8), np.uint8)
            wide[:, :6] = np.frombuffer(r[6], np.uint8).reshape(-1, 6)
            sets.append(wide.view("<u8").ravel())
        links, group, edges = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
        for i, others in compare(sets, [r[5] for r in rows], rows[0][0], np.array([r[2] for r in rows]), threshold):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined, first = np.unique(group[others], return_index=True)
            new = joined != group[i]
            if new.any():
                edges += [(ids[i], ids[x]) for x in others[first[new]]]
                group[np.isin(group, joined)] = group[i]
        some = np.flatnonzero(links)
        if len(some):
            yield pa.record_batch([
                pa.array([*ids[some].tolist(), *(int(a) for a, _ in edges)], pa.int64()), pa.array([*[None] * len(some), *(int(b) for _, b in edges)], pa.int64()),
                pa.array([*links[some].tolist(), *[0] * len(edges)], pa.int64()),
            ], ["a", "b", "links"])

    compared = docs.join(members, "doc_id").mapInArrow(emit, schema).repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    compared = compared.mapInArrow(verify, "a long, b long, links long").checkpoint()
    links = compared.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected(compared.where("b IS NOT NULL")).withColumnRenamed("node", "first_id")
    return alike.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("grams").alias("n_grams"))
