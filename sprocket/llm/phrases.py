"""Remove repeated phrases: of every window of words, only the first occurrence stays.

Passages that may recur are gathered by anchor (see :mod:`sprocket.llm.repeats`). Each
task confirms which windows of words do recur in its passages, compiles those into an
Aho-Corasick automaton, and streams the passages through it to locate every
occurrence. An automaton is thus a shard for a range of anchors, and each document
passes only those shards that can find something in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sprocket.llm import columnar as col
from sprocket.llm import repeats

WINDOW = 20
CORE = 7
#: Anchors that occur more often than this are split by the windows themselves.
OFTEN = 5000
#: Words become characters from here on, beyond the surrogates.
_FIRST_CHARACTER = 0x10000


def _word_symbols(part: col.Slice) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = col.words(part.data, part.offsets)
    return col.span_hashes(part.data, starts, ends), firsts


def _cut(part: col.Slice):
    """Words between two places, joined by single spaces."""
    starts, ends, _ = col.words(part.data, part.offsets)
    lengths = ends - starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    inside = ~col.SPACE[part.data]
    joined[np.flatnonzero(inside) + np.repeat(begin - starts, lengths)] = part.data[inside]
    whole = joined.tobytes()
    return lambda a, b: [whole[x:y] for x, y in zip(begin[a].tolist(), (begin[b - 1] + lengths[b - 1]).tolist(), strict=True)]


def first_occurrences(table: pa.Table, width: int) -> pa.RecordBatch:
    """The window starts of whole groups of passages that no earlier window repeats."""
    ids = table["doc_id"].to_numpy()
    rows, starts = repeats.unrolled(table)
    keep = np.ones(len(rows), bool)
    # windows of frequent anchors come one by one, with their hash as the anchor
    single = table["content"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
    alone = np.flatnonzero(single[rows])
    order = alone[np.lexsort((starts[alone], ids[rows[alone]], table["anchor"].to_numpy()[rows[alone]]))]
    keep[order[np.diff(table["anchor"].to_numpy()[rows[order]], prepend=0) == 0]] = False
    if len(order):
        keep[order[0]] = True

    passages = np.flatnonzero(~single)
    if len(passages):
        data, offsets = col.flat(table["content"].combine_chunks().take(pa.array(passages)))
        begin, end, firsts = col.words(data, offsets)
        hashes = col.span_hashes(data, begin, end)
        _, letters = np.unique(hashes, return_inverse=True)
        text = (letters + _FIRST_CHARACTER).astype("<u4").tobytes().decode("utf-32-le")
        windows = col.windows(hashes, width)
        where = np.flatnonzero(~single[rows])
        of = np.searchsorted(passages, rows[where])
        at = firsts[of] + starts[where] - table["first"].to_numpy()[rows[where]]
        _, number, counts = np.unique(windows[at], return_inverse=True, return_counts=True)
        recurs = np.flatnonzero(counts[number] > 1)
        if len(recurs):
            import ahocorasick

            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for place in at[recurs[np.unique(number[recurs], return_index=True)[1]]].tolist():
                automaton.add_word(text[place : place + width], len(automaton))
            automaton.make_automaton()
            place_of = np.full(len(text) + 1, -1)
            place_of[at] = where
            found = [
                (phrase, start)
                for i in np.unique(of[recurs]).tolist()
                for end, phrase in automaton.iter(text, int(firsts[i]), int(firsts[i + 1]))
                if (start := place_of[end - width + 1]) >= 0
            ]
            phrase, start = np.array(found).T
            order = np.lexsort((starts[start], ids[rows[start]], phrase))
            keep[start[order[np.diff(phrase[order], prepend=-1) == 0]]] = False
    return repeats.ranges(ids[rows], starts, keep)


def remove_repeated_phrases(docs: DataFrame, width: int = WINDOW, core: int = CORE, often: int = OFTEN) -> DataFrame:
    """Drop every word that a window of ``width`` words covers whose words also start earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start.
    Windows are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces. Words are parted by white space. A
    null text has no words. Rows with one
    id are one document, with the smallest of their texts; all of them are returned. Rows without
    an id are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches):
            starts, ends, firsts = col.words(part.data, part.offsets)
            gone = repeats.covered(firsts, part, width)
            first_id = part.batch.column("first_id").fill_null(-1).to_numpy()
            copy = (part.batch.column("copies").fill_null(1).to_numpy() > 1) & (first_id != part.batch.column("doc_id").to_numpy())
            counts = np.diff(firsts)
            gone |= np.repeat(copy & (counts >= width), counts)
            removed = np.bincount(np.repeat(np.arange(len(counts)), counts), gone, len(counts)).astype(np.int64)
            kept = []
            for row in range(len(counts)):
                if removed[row] == counts[row]:
                    kept.append("")
                    continue
                words = part.text(row).split()
                if removed[row]:
                    words = [w for w, g in zip(words, gone[firsts[row] : firsts[row + 1]].tolist(), strict=True) if not g]
                kept.append(b" ".join(words).decode())
            yield pa.record_batch([part.batch.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    found = repeats.find_repeats(docs, _word_symbols, _cut, lambda table: first_occurrences(table, width), width, core, often)
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
