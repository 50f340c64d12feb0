"""Substring and phrase removal, and the suffix array, against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from rows import documents, odd_texts, prose

from sprocket.llm.phrases import remove_repeated_phrases
from sprocket.llm.repeats import groups
from sprocket.llm.substrings import remove_repeated_substrings
from sprocket.llm.suffixes import suffix_array


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(3000):
        x = rng.integers(0, rng.integers(1, 5), rng.integers(0, 14))
        assert suffix_array(x).tolist() == sorted(range(len(x)), key=lambda i: tuple(x[i:]))


@pytest.mark.parametrize("often", [1000, 1])
def test_phrases_match_brute_force(spark, often):
    texts = odd_texts()
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for a in range(len(words) - 19):
            window = tuple(words[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = remove_repeated_phrases(documents(spark, texts), often=often).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


@pytest.mark.parametrize("often", [1000, 1])
def test_substrings_match_brute_force(spark, often):
    texts = [(t or "").encode() for t in odd_texts()]
    counts = Counter(t[a : a + 400] for t in texts for a in range(len(t) - 399))
    want = {}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text) + 1, int)
        for a in range(len(text) - 399):
            if counts[text[a : a + 400]] > 1:
                gone[a] += 1
                gone[a + 400] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes())
    got = remove_repeated_substrings(documents(spark, odd_texts()), often=often).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_rows_are_one_document_and_all_returned(spark):
    shared = prose(1, 90)
    docs = documents(spark, [f"{prose(2, 50)} {shared}", prose(3, 120), f"{shared} {prose(4, 50)}"])
    docs = docs.union(docs.where("doc_id < 2"))
    words = remove_repeated_phrases(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in words) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 90)]
    found = remove_repeated_substrings(docs).collect()
    assert sorted((r.doc_id, r.n_removed >= len(shared.encode())) for r in found) == [(0, True), (0, True), (1, False), (1, False), (2, True)]


def test_large_batches_are_compared_in_small_tables_of_whole_groups():
    anchors = np.sort(np.random.default_rng(1).integers(0, 3000, 10_000))
    tables = [t["anchor"].to_numpy() for t in groups([pa.record_batch([pa.array(anchors)], ["anchor"])], rows=500)]
    assert np.concatenate(tables).tolist() == anchors.tolist()
    assert max(map(len, tables)) < 1000
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
