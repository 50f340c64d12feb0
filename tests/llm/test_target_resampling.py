"""Importance resampling against the same sums written plainly."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from rows import documents, odd_texts, prose
from sprocket.llm import target_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def expected(texts, target):
    own = {i: buckets_of(text) for i, text in enumerate(texts)}
    s, t = sum((c for _, c in own.values()), Counter()), sum((buckets_of(x)[1] for x in target), Counter())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for i, (_, counts) in own.items():
        weight = sum(n * gain(b) for b, n in counts.items()) // max(counts.total(), 1)
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, (n, _) in own.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: 25 * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_same_draw_as_written_plainly(spark):
    texts = [*odd_texts(), *(prose(i, 15 + i, 60) for i in range(60)), "Naïve-café, x_1\x00y 'tis  20%", "é" * 70 + " " + "z" * 100 + " end", prose(9, 9000, 50)]
    target = [prose(100, 200, 60), None, "A Target; text"]
    out = resampling.resample(documents(spark, texts), spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == expected(texts, target)
    assert out.where("rank IS NOT NULL").count() > 15


def test_repeated_rows_and_rows_without_id(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, text)], "doc_id long, text string")
    out = resampling.resample(docs, docs.select("text"), share=50).collect()
    assert sorted(r.rank for r in out if r.rank) == [1, 2] and sum(r.score is None for r in out) == 1
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0
