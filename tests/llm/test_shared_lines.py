"""Dropping lines that documents share, against a plain count over all lines."""

from collections import defaultdict
from hashlib import blake2b

import numpy as np

from rows import documents, odd_texts, prose
from sprocket.llm import shared_lines

SPACE = " \t\n\v\f\r"


def expected(texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def test_same_lines_go_as_in_a_plain_count(spark):
    menu, notice = "Home | About us | Contact Ä", "  ALL rights reserved by the owner\t"
    texts = [f"{menu}\n{prose(i, 12)}\nshort\n{notice if i % 3 else notice.upper()}\r\n{menu.lower()}" for i in range(9)]
    texts += [None, "", "\n\n", f"{menu}", "only in two documents at all", "only in two documents at all", *odd_texts()]
    docs = documents(spark, texts)
    out = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in shared_lines.drop_shared_lines(docs).collect()}
    assert out == expected(texts)
    assert sum(dropped for _, dropped, _ in out.values()) > 20


def test_repeated_rows_are_one_document_and_rows_without_id_stay(spark):
    line = "a line of more than twenty characters"
    rows = [(1, line), (1, line), (2, line), (None, line)]
    out = shared_lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in out.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    rows.append((3, line))
    out = shared_lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in out.collect()) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert shared_lines.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filters_miss_no_repeat_and_stop_most_single_lines(spark):
    keys = np.frombuffer(b"".join(blake2b(str(i).encode(), digest_size=16).digest() for i in range(3000)), np.uint8)
    filters = shared_lines.SeenTwice(bits=1 << 15)
    filters.add(keys)
    filters.add(keys[: 16 * 500])
    found = filters.repeated(keys)
    assert found[:500].all() and found[500:].mean() < 0.1
    # single lines that the filters stop are not counted exactly
    docs = documents(spark, [f"{prose(i, 30)}\nthe same line in all documents" for i in range(40)])
    assert shared_lines.suspected_lines(docs, 20, 4).count() == 40
