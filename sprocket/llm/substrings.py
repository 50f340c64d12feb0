"""Remove byte strings that occur more than once, found with suffix arrays.

Passages that may recur are gathered by anchor (see :mod:`sprocket.llm.repeats`). Each task
writes the passages of its groups as sequences of small blocks, aligned at their common
anchor, and builds one suffix array over them. Neighbours in it that begin with the same
blocks show which windows may repeat; the bytes at their edges then decide exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sprocket.llm import columnar as col
from sprocket.llm import repeats
from sprocket.llm.suffixes import suffix_array

WIDTH = 400
CORE = 250
#: Anchors that occur more often than this are split by the windows themselves.
OFTEN = 2000
BLOCK = 16


def _byte_symbols(part: col.Slice) -> tuple[np.ndarray, np.ndarray]:
    return part.data, part.offsets


def _cut(part: col.Slice):
    whole = part.data.tobytes()
    return lambda a, b: [whole[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]


def may_repeat(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, anchor: np.ndarray, depth: int) -> np.ndarray:
    """Flags for all bytes at which ``depth`` whole blocks begin that another passage of the same anchor has, too."""
    skip = place % BLOCK
    counts = np.maximum(np.diff(offsets) - skip, 0) // BLOCK
    rows = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    starts = (np.arange(len(rows)) - np.repeat(ends - counts, counts)) * BLOCK + (offsets[:-1] + skip)[rows]
    # the anchor and the distance to it are part of a block, so that blocks match only where passages line up
    aligned = (starts - offsets[rows] - place[rows]).astype(np.uint64)
    blocks = col.mixed(col.span_hashes(data, starts, starts + BLOCK) ^ col.mixed(anchor.view(np.uint64)[rows] + aligned))
    _, number = np.unique(blocks, return_inverse=True)
    # passages end with marks of their own
    text = np.empty(len(blocks) + len(counts), np.int64)
    marks = ends + np.arange(len(counts))
    at = np.arange(len(blocks)) + rows
    text[at], text[marks] = number + len(counts), np.arange(len(counts))
    order = suffix_array(text)
    # two neighbours share their first blocks if the runs of blocks are equal
    run = np.arange(len(text), dtype=np.uint64)
    deep = col.windows(text.astype(np.uint64), depth)
    fits = np.zeros(len(text), bool)
    fits[at] = at + depth <= marks[rows]
    whole = np.flatnonzero(fits)
    run[whole] = deep[whole]
    ordered = run[order]
    same = (ordered[1:] == ordered[:-1]) & fits[order[1:]] & fits[order[:-1]]
    again = np.zeros(len(text), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found = np.zeros(len(data) + 1, bool)
    found[starts[again[at]]] = True
    return found


def single_windows(table: pa.Table, width: int) -> pa.RecordBatch:
    """The window starts of whole groups of passages whose bytes occur nowhere else."""
    ids, n, anchor = table["doc_id"].to_numpy(), table["n"].to_numpy(), table["anchor"].to_numpy()
    rows, starts = repeats.unrolled(table)
    keep = n[rows] == 1
    # windows of frequent anchors come one by one, with their hash as the anchor
    content = table["content"].combine_chunks()
    single = content.is_null().to_numpy(zero_copy_only=False)
    _, number, counts = np.unique(anchor[single], return_inverse=True, return_counts=True)
    keep[single[rows]] &= (counts[number] == 1)

    # a group of one passage has nothing to compare
    _, number, counts = np.unique(anchor[~single], return_inverse=True, return_counts=True)
    passages = np.flatnonzero(~single)[counts[number] > 1]
    if len(passages):
        data, offsets = col.flat(content.take(pa.array(passages)))
        depth = (width - BLOCK + 1) // BLOCK
        place = table["place"].to_numpy()[passages].astype(np.int64)
        found = may_repeat(data, offsets, place, anchor[passages], depth)
        chosen = np.zeros(len(single), bool)
        chosen[passages] = True
        where = np.flatnonzero(chosen[rows])
        of = np.searchsorted(passages, rows[where])
        inner = starts[where] - table["first"].to_numpy()[rows[where]]
        block = offsets[of] + inner + (place[of] - inner) % BLOCK
        able = found[block]
        where, at = where[able], (offsets[of] + inner)[able]
        exact = col.mixed(col.windows(data, width)[at] ^ anchor[rows[where]].view(np.uint64))
        _, number, counts = np.unique(exact, return_inverse=True, return_counts=True)
        keep[where[counts[number] > 1]] = False
    return repeats.ranges(ids[rows], starts, keep)


def remove_repeated_substrings(docs: DataFrame, width: int = WIDTH, core: int = CORE, often: int = OFTEN) -> DataFrame:
    """Drop every byte that a string of ``width`` bytes covers which also starts anywhere else.

    Texts are UTF-8 bytes; a null text is empty. Matches stay within one document but may
    overlap each other, and strings are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the other
    bytes. Rows with one
    id are one document, with the smallest of their texts; all of them are returned. Rows without
    an id are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches, limit=repeats.TEXT_AT_ONCE):
            sizes = np.diff(part.offsets)
            gone = repeats.covered(part.offsets, part, width)
            copied = part.batch.column("copies").fill_null(1).to_numpy() > 1
            gone |= np.repeat(copied & (sizes >= width), sizes)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1] | (rows[1:] != rows[:-1])
            stay = part.data[~gone]
            removed = np.bincount(rows, gone, len(sizes)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes - removed)])
            kept = stay.tobytes()
            yield pa.record_batch([
                part.batch.column("doc_id"), pa.array(sizes), pa.array(removed), pa.array(np.bincount(rows, begins, len(sizes)).astype(np.int64)),
                pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary()),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeats.find_repeats(docs, _byte_symbols, _cut, lambda table: single_windows(table, width), width, core, often)
    return found.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
