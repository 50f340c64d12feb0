"""Near duplicates, benchmark items and fingerprints."""

import hashlib
import tracemalloc

import pyarrow as pa
import pytest
from rows import documents, odd_texts, prose

from sprocket.llm import benchmarks, fingerprints
from sprocket.llm import columnar as col
from sprocket.llm.near_duplicates import similar_documents
from sprocket.operators.components import connected


def grams(text):
    words = tuple((text or "").split())
    return frozenset(words[i : i + 5] for i in range(len(words) - 4)) or frozenset([words])


@pytest.mark.parametrize("block", [1000, 2])
def test_links_and_classes_match_brute_force(spark, block):
    texts = odd_texts()
    base = prose(8, 200).split()
    for i in range(6):  # near copies of each other, each with another word changed
        texts.append(" ".join([*base[: 30 * i], f"new{i}", *base[30 * i + 1 :]]))
    sets = [grams(t) for t in texts]
    links = {i: {j for j in range(len(sets)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    got = similar_documents(documents(spark, texts), block=block).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (group[i], len(links[i])) for i in links}


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, [prose(i, 50) for i in range(5)] + [f"{prose(1, 50)} end"])
    got = similar_documents(docs.union(docs.where("doc_id IN (1, 2)"))).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0), (5, 1, 1)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}, 201: 200}


def test_benchmark_items_are_found_despite_small_changes(spark):
    items = [prose(20 + i, n, 5000) for i, n in enumerate((3, 12, 30, 60, 90))]
    changed = items[4].split()
    changed[2] = "changed"
    texts = [
        f"{prose(1, 50)} {items[2].upper().replace('É', 'é')}! {prose(2, 50)}", f"{prose(3, 20)} {' '.join(changed)}", f"({items[0]})", items[1], prose(4, 300),
        None, "", " ".join(items[3].split()[:30]), f"{items[1]} {items[1]}",
        " ".join(items[3].split()[:-1]), " ".join(items[4].split()[9:]), items[2].split(" ", 1)[1],
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, " ")], "item_id long, text string")
    want = {(0, 2), (1, 4), (2, 0), (3, 1), (8, 1), (9, 3), (10, 4), (11, 2)}
    for per_pass in (100, 2, 1):
        got = benchmarks.find_benchmark_items(documents(spark, texts).coalesce(per_pass), benchmark, items=per_pass).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert {r.doc_id: r.first_word for r in got}[0] == 50
    assert {r.doc_id: (r.first_word, r.n_words, r.similarity) for r in got}[9] == (0, 59, 55 / 56)
    assert benchmarks.find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_a_repetitive_text_needs_little_memory():
    # a made-up text that repeats a shingle of an item at every place
    item, text = "again " * 60, ("again " * 400_000).encode()
    index = benchmarks.ItemIndex([1], [item], benchmarks.SHINGLE, benchmarks.RADIUS)
    batch = pa.record_batch([pa.array([text.decode()])], ["text"])
    (part,) = col.slices([batch])
    tracemalloc.start()
    found = list(index.search(part, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x[:2] for x in found] == [(0, 1)] and peak < 150 * len(text)


def test_fingerprints_estimate_generalised_jaccard(spark):
    left, right = prose(1, 400, 30).split(), prose(2, 200, 30).split()
    bags = [{w: x.count(w) for w in set(x)} for x in (left, left[:300] + right)]
    true = sum(min(bags[0].get(w, 0), bags[1].get(w, 0)) for w in {*bags[0], *bags[1]}) / sum(max(bags[0].get(w, 0), bags[1].get(w, 0)) for w in {*bags[0], *bags[1]})
    rows = fingerprints.fingerprint_documents(documents(spark, [" ".join(left), " ".join(left[:300] + right)]), size=2048, shingle=1).orderBy("doc_id").collect()
    a, b = (bytes.fromhex(r.fingerprint) for r in rows)
    same = sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / 2048
    assert abs(same - true) < 0.05


def test_edited_texts_take_the_start_of_the_next(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in fingerprints.compare_edited(spark, documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[6].fingerprint == got[7].fingerprint == got[15].fingerprint and got[6].near_next == 1
    assert got[12].near_edited > 0.4 > got[12].near_next
    assert fingerprints.compare_edited(spark, documents(spark, texts).limit(0)).count() == 0
