"""Drop lines that several documents share, such as menus and notices, keeping them in one document.

Most lines of a corpus occur once, so comparing all of them exactly would shuffle nearly the
whole corpus for little. Two Bloom filters tell them apart first: one holds the lines seen
once, the other those seen again. The filters are cut into shards by the hash of a line, as
many as the corpus needs, and no task holds more than one pair. Every shard gets its hashes
twice, first to fill its filters and then to be tested. Only lines in the second filter go on
to the exact count, where false alarms end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col
from sprocket.llm.repeats import flat_lists

DOCUMENTS = 3
LENGTH = 20
#: Bits of one Bloom filter, how many of them a line sets, and how many lines a filter is meant for.
BITS = 1 << 24
PROBES = 4
LINES = 1 << 21

_SPACE = " \t\n\v\f\r"
#: What a row does in its shard: its lines fill the filters, are tested, or are known to repeat.
_FILL, _TEST, _KNOWN = 0, 1, 2


def line_keys(text: str, length: int) -> list[bytes | None]:
    """A 16-byte digest for each line, by its letters without outer white space and in lower case (A-Z only).

    A line of fewer than ``length`` code points has None.
    """
    keys = (line.strip(_SPACE) for line in text.split("\n"))
    return [blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= length else None for key in keys]


class SeenTwice:
    """A pair of Bloom filters: added once, a key is in the first; added again, it is in the second, too."""

    def __init__(self, bits: int = BITS, probes: int = PROBES):
        self.bits, self.probes = bits, probes
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte and flag of all bits of each key, from the two halves of its digest."""
        halves = keys.view("<u8").reshape(-1, 2)
        at = (halves[:, :1] + np.arange(self.probes, dtype=np.uint64) * (halves[:, 1:] | np.uint64(1))) % np.uint64(self.bits)
        return (at >> np.uint64(3)).astype(np.int64), np.left_shift(np.uint8(1), (at & np.uint64(7)).astype(np.uint8))

    def add(self, keys: np.ndarray) -> None:
        """Add different keys; those in the first filter already go to the second."""
        byte, flag = self._places(keys)
        again = (self.once[byte] & flag).all(1)
        np.bitwise_or.at(self.twice, byte[again], flag[again])
        np.bitwise_or.at(self.once, byte, flag)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that were not added twice."""
        byte, flag = self._places(keys)
        return (self.twice[byte] & flag).all(1)


def _dealt(ids: list[int], keys: list[bytes], shards: int) -> Iterator[tuple]:
    """Rows (shard, task, keys, documents) for the lines of some documents, each once for a document."""
    if not keys:
        return
    docs = np.array(ids, np.int64)
    found, number, counts = np.unique(np.frombuffer(b"".join(keys), "S16"), return_inverse=True, return_counts=True)
    home = (found.view("<u8")[::2] % np.uint64(shards)).astype(np.int64)

    def rows(task: int, where: np.ndarray, which: np.ndarray, documents: np.ndarray | None) -> Iterator[tuple]:
        order = np.argsort(where, kind="stable")
        cuts = np.flatnonzero(np.diff(where[order], prepend=-1))
        for part in np.split(order, cuts[1:]) if len(order) else []:
            yield int(where[part[0]]), task, found[which[part]].tobytes(), documents[part].tolist() if documents is not None else None

    several = np.flatnonzero(counts > 1)
    yield from rows(_FILL, home, np.arange(len(found)), None)
    yield from rows(_FILL, home[several], several, None)
    # a line that repeats here needs no test; going anywhere, a very frequent one burdens no single shard
    known = counts[number] > 1
    yield from rows(_TEST, home[number[~known]], number[~known], docs[~known])
    yield from rows(_KNOWN, docs[known] % shards, number[known], docs[known])


def suspected_lines(docs: DataFrame, length: int, shards: int) -> DataFrame:
    """``key`` and ``doc_id`` of all lines that occur in several documents, and of a few others."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            ids, keys = [], []
            for doc_id, text in zip(part.batch.column("doc_id").to_pylist(), part.batch.column("text").to_pylist(), strict=True):
                own = {key for key in line_keys(text or "", length) if key}
                ids += [doc_id] * len(own)
                keys += own
            rows = list(_dealt(ids, keys, shards))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["shard", "task", "keys", "docs"])

    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, filters = None, None
        for batch in batches:
            for own, task, keys, docs in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                digests = np.frombuffer(keys, np.uint8)
                if own != shard:
                    shard, filters = own, SeenTwice()
                if task == _FILL:
                    filters.add(digests)
                    continue
                hits = np.flatnonzero(filters.repeated(digests)) if task == _TEST else range(len(docs))
                if len(hits):
                    yield pa.record_batch([pa.array([keys[16 * i : 16 * i + 16] for i in hits], pa.binary()), pa.array([docs[i] for i in hits], pa.int64())], ["key", "doc_id"])

    dealt = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(deal, "shard long, task int, keys binary, docs array<long>")
    return dealt.repartition("shard").sortWithinPartitions("shard", "task").mapInArrow(test, "key binary, doc_id long")


def drop_shared_lines(docs: DataFrame, documents: int = DOCUMENTS, length: int = LENGTH) -> DataFrame:
    """Drop every line that ``documents`` or more documents hold, except in the one of the largest id.

    Lines are compared without white space at their ends and with A-Z in lower case; shorter
    ones than ``length`` code points always stay. ``documents`` is 2 at least. Returns
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``kept``, the other lines.

    A null or empty text is one empty line. Rows with one ``doc_id`` count as one document and
    are all returned; rows without an id are returned unchanged and not counted.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    # a line has ``length`` characters and a line feed, so this many lines can be compared at most
    most = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-most // ((length + 1) * LINES)))
    found = suspected_lines(docs, length, shards).checkpoint()
    # grouped by a struct, the counts are not yet dealt out as the join needs them, so that the
    # join can be split where a line is very frequent
    shared = found.groupBy(F.struct("key").alias("k")).agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
    shared = shared.where(F.col("n") >= documents).select("k.key", "last")
    gone = found.join(shared, "key").where("doc_id != last").groupBy("doc_id").agg(F.collect_set("key").alias("gone"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            texts = [text or "" for text in part.batch.column("text").to_pylist()]
            lines = [text.count("\n") + 1 for text in texts]
            dropped = [0] * len(texts)
            rows, keys = flat_lists(part.batch.column("gone"))
            lost: dict[int, set[bytes]] = {}
            for row, key in zip(rows.tolist(), keys.to_pylist(), strict=True):
                lost.setdefault(row, set()).add(key)
            for row, keys in lost.items():
                stay = [line for line, key in zip(texts[row].split("\n"), line_keys(texts[row], length), strict=True) if key not in keys]
                dropped[row], texts[row] = lines[row] - len(stay), "\n".join(stay)
            yield pa.record_batch([part.batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"])

    return docs.join(gone, "doc_id", "left").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept string")
