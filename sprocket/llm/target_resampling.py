"""Draw documents that resemble a target text collection, by importance resampling.

Every document becomes a bag of hashed features: all runs of one or a few consecutive words.
A feature gains as much as it is more frequent in the target than in the corpus, and the mean
gain of its features weighs a document. Random noise that depends on the document alone turns
the highest weights into a weighted draw without replacement.

The words come from an untrained pre-tokeniser, which returns them with their offsets. The
offsets are then widened to windows of words, whose checksums number the buckets, so no
feature is ever built as a string.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col
from sprocket.operators.keys import assign_surrogate_key

LONGEST = 2
BUCKETS = 10_000
LEAST_WORDS = 20
SHARE = 25
SEED = 7

_PARTING = r"[\x00-/:-`{-\x7f]+"  # in lower case: all of ASCII but letters and digits
#: The pre-tokeniser slows down on long texts, so it gets them in parts of about this many characters.
_PART = 1 << 13
#: Words of more bytes than this are hashed one by one.
_LONG = 64


def _crc_table() -> np.ndarray:
    """What a byte adds to a CRC-32, for all 256 bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _crc_table()


def carried_on(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values, each continued over ``data[start:end]``."""
    state, sizes = ~crc, ends - starts
    long = np.flatnonzero(sizes > _LONG)
    left, at = np.flatnonzero((sizes > 0) & (sizes <= _LONG)), 0
    while len(left):
        state[left] = _CRC[(state[left] ^ data[starts[left] + at]) & np.uint32(255)] ^ (state[left] >> np.uint32(8))
        at += 1
        left = left[sizes[left] > at]
    out = ~state
    out[long] = [zlib.crc32(data[a:b], c) for a, b, c in zip(starts[long].tolist(), ends[long].tolist(), crc[long].tolist(), strict=True)]
    return out


def word_offsets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of lower-case texts, and the number of words of each text."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    split, parting = Split(Regex(_PARTING), "removed"), re.compile(_PARTING)
    found, counts, before = [np.zeros(0, np.int64)], [], 0
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        text, at, words = data[begin:end].tobytes().decode(), 0, 0
        while at < len(text):
            cut = parting.search(text, at + _PART)
            to = cut.end() if cut else len(text)
            places = [place for _, pair in split.pre_tokenize_str(text[at:to]) for place in pair]
            found.append(np.array(places, np.int64) + (before + at))
            words += len(places) // 2
            at = to
        counts.append(words)
        before += len(text)
    # offsets count characters; every byte but a continuation byte begins one
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    places = characters[np.concatenate(found)].reshape(-1, 2)
    return places[:, 0], places[:, 1], np.array(counts, np.int64)


def features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of up to ``longest`` words, by text, and the number of words of each text."""
    data = col.lowered(data)
    starts, ends, counts = word_offsets(data, offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    crc, first = np.zeros(len(row), np.uint32), np.arange(len(row))
    rows, found, space = [], [], np.array([0x20], np.uint8)
    for more in range(longest):
        if more:
            fits = (first + more < len(row)) & (row[np.minimum(first + more, len(row) - 1)] == row[first])
            crc, first = crc[fits], first[fits]
            crc = carried_on(crc, space, np.zeros(len(first), np.int64), np.ones(len(first), np.int64))
        crc = carried_on(crc, data, starts[first + more], ends[first + more])
        rows.append(row[first])
        found.append(crc % np.uint32(buckets))
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(rows, kind="stable")
    return rows[order], found[order], counts


def bucketed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``features``, the packed bucket numbers of all features of a text."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches, limit=1 << 20):
            rows, found, counts = features(part.data, part.offsets, longest, buckets)
            at = (col.by_row(rows, len(counts)) * np.dtype(kind).itemsize).tolist()
            packed = found.astype(kind).tobytes()
            yield pa.record_batch([part.batch.column("doc_id"), pa.array(counts), pa.array([packed[a:b] for a, b in zip(at, at[1:])], pa.binary())], ["doc_id", "n_words", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, features binary")


def histogram(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task sums its own, so ``buckets`` rows reach the driver."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(col.flat(batch.column("features"))[0].view(kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in found.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, for each bucket."""
    total, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets)))) for s, t in pairs], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED
) -> DataFrame:
    """Draw ``share`` percent of the documents of ``least_words`` or more, preferring those like the texts of ``target``.

    Returns ``doc_id``, ``n_features``, ``weight`` (mean gain of the features in thousandths,
    rounded down), ``score`` (weight and noise) and ``rank`` for every document: 1, 2, 3 and so
    on by falling score, then rising id, for those drawn, else null.

    Words are runs of letters, digits and everything beyond ASCII, in lower case (A-Z only). A
    text without words, null ones too, has no features and weight 0. Repeated rows are
    documents of their own with equal scores. Rows without an id have no score and are not drawn.
    """
    kind = "<u2" if buckets <= 1 << 16 else "<u4"
    found = bucketed(docs, longest, buckets).checkpoint()
    gain = gains(histogram(found, buckets), histogram(bucketed(target.withColumn("doc_id", F.lit(0).cast("long")), longest, buckets), buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = col.flat(batch.column("features"))
            sums = np.concatenate([[0], np.cumsum(gain[data.view(kind)])])
            ends = offsets // np.dtype(kind).itemsize
            n = np.diff(ends)
            weight = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1)
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = found.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    drawn = share * scored.where(able).count() // 100
    ranked = assign_surrogate_key(scored.where(able), [F.col("score").desc(), F.col("doc_id").asc()], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
