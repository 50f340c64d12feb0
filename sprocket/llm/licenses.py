"""Find license statements in documents.

Two ways work together. Fixed phrases are found wherever their words stand one after
another. Longer notices are found by an exact set-similarity join of word windows with
notice templates: a window matches when it contains at least ``threshold`` of a
template's distinct words. Windows have twice as many words as the template, so line
breaks do not matter, and comment marks or a name may stand within a notice. Template
words are ordered from the rarest in the corpus to the most frequent. A window must hold
one of a template's first words in that order (prefix filter), so only the words around
those are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col

#: Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening words of common notices, as their publishers ask to have them quoted.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}
THRESHOLD = 0.9


def _tokens(text: str) -> list[str]:
    data, offsets = col.flat(pa.array([text]))
    data = col.lowered(data)
    starts, ends, _ = col.words(data, offsets, col.NOT_LETTER)
    return [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]


class _Vocabulary:
    """Numbers for the words of phrases and templates; every other word is -1."""

    def __init__(self, texts: Iterable[str]):
        self.words = sorted({w for t in texts for w in _tokens(t)})
        data, offsets = col.flat(pa.array(self.words, pa.string()))
        hashes = col.span_hashes(data, offsets[:-1], offsets[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], -1).astype(np.int32)

    def of(self, part: col.Slice) -> tuple[np.ndarray, ...]:
        data = col.lowered(part.data)
        starts, ends, firsts = col.words(data, part.offsets, col.NOT_LETTER)
        return self.ids(col.span_hashes(data, starts, ends)), starts, firsts


def word_counts(docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """How often each word of the vocabulary occurs in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.words) + 1, np.int64)
        for part in col.slices(batches):
            total += np.bincount(vocabulary.of(part)[0] + 1, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total) - 1, dtype=np.int32)), pa.array(total[1:])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(len(vocabulary.words), np.int64)
    for word, n in found:
        counts[word] = n
    return counts


def _distinct_from(at: np.ndarray, ids: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """Number of distinct ``ids`` in the window of ``width`` words that starts at each place.

    Places are in order; ``begin`` is the first word of the text of each, which no window crosses.
    """
    order = np.argsort(ids, kind="stable")
    last = np.full(len(at), -1)
    last[order[1:]] = np.where(ids[order[1:]] == ids[order[:-1]], at[order[:-1]], -1)
    # a word counts for the windows that start after its last occurrence and reach it
    since = np.searchsorted(at, np.maximum(np.maximum(last, at - width) + 1, begin))
    return np.cumsum(np.bincount(since, minlength=len(at))) - np.arange(len(at))


def find_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """License labels of every text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the smallest and largest start of a phrase, else null),
    ``base_labels`` (of phrases), ``labels`` (of phrases and templates), both distinct,
    sorted and joined by commas, and ``score``: 1 with a phrase, else the largest
    containment of a template in a window that passes the threshold, else 0. Null texts
    count as empty. Phrases and templates are small parameters, held by every task.
    """
    vocabulary = _Vocabulary([*phrases, *templates.values()])
    number = {w: i for i, w in enumerate(vocabulary.words)}
    counts = word_counts(docs, vocabulary)
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((np.arange(len(counts)), counts))] = np.arange(len(counts))
    known = [(label, [number[w] for w in _tokens(p)]) for p, label in phrases.items()]
    sets = [(label, sorted({number[w] for w in _tokens(t)}, key=lambda x: rank[x])) for label, t in templates.items()]
    needed = [math.ceil(threshold * len(s) - 1e-9) for _, s in sets]
    # a word's place in each template's order, or -1
    place = np.full((len(counts) + 1, len(sets)), -1)
    for j, (_, ids) in enumerate(sets):
        place[ids, j] = np.arange(len(ids))
    prefix = (place >= 0) & (place <= np.array([len(s) - n for (_, s), n in zip(sets, needed, strict=True)]))
    widths = [2 * len(_tokens(t)) for t in templates.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            yield scanned(part)

    def scanned(part: col.Slice) -> pa.RecordBatch:
        ids, starts, firsts = vocabulary.of(part)
        size = len(firsts) - 1
        rows = np.repeat(np.arange(size), np.diff(firsts))
        base: list[set[str]] = [set() for _ in range(size)]
        labels: list[set[str]] = [set() for _ in range(size)]
        n_base, first, last, score = np.zeros(size, np.int64), np.full(size, 2**62), np.full(size, -1), np.zeros(size)
        for label, phrase in known:
            n = len(ids) - len(phrase) + 1
            if n <= 0:
                continue
            at = np.flatnonzero(ids[:n] == phrase[0])
            for i, word in enumerate(phrase):
                at = at[ids[at + i] == word]
            at = at[rows[at] == rows[at + len(phrase) - 1]]
            np.add.at(n_base, rows[at], 1)
            np.minimum.at(first, rows[at], at - firsts[rows[at]])
            np.maximum.at(last, rows[at], at - firsts[rows[at]])
            for row in set(rows[at].tolist()):
                base[row].add(label)
        some = np.flatnonzero(ids >= 0)
        for j, (label, template) in enumerate(sets):
            hits = some[prefix[ids[some], j]]
            if not len(hits):
                continue
            at = some[place[ids[some], j] >= 0]
            at = at[np.searchsorted(hits, at - widths[j], "right") < np.searchsorted(hits, at + widths[j])]
            held = _distinct_from(at, ids[at], firsts[rows[at]], widths[j])
            full = held >= needed[j]
            np.maximum.at(score, rows[at[full]], held[full] / len(template))
            for row in set(rows[at[full]].tolist()):
                labels[row].add(label)
        return pa.record_batch([
            part.batch.column("doc_id"), pa.array(np.diff(firsts)), pa.array(n_base),
            pa.array(first, mask=n_base == 0), pa.array(last, mask=n_base == 0),
            pa.array([",".join(sorted(x)) for x in base], pa.string()),
            pa.array([",".join(sorted(x | y)) for x, y in zip(base, labels, strict=True)], pa.string()),
            pa.array(np.where(n_base > 0, 1.0, score)),
        ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
