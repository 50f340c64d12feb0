"""Texts of Arrow batches as flat byte arrays, with vectorised word finding and hashing.

All functions work on whole slices of a batch at once: the texts of a slice lie
one after the other in one byte array, and every word or window is a position in
it. Hashes are 64-bit polynomial hashes of table-mapped symbols, so equal content
has equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240501).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low : high + 1] = True
    return mask


#: Tab, line feed, vertical tab, form feed, carriage return and space part words.
SPACE = byte_mask((0x09, 0x0D), (0x20, 0x20))
#: ASCII other than letters and digits parts words; every other byte belongs to one.
NOT_LETTER = byte_mask((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Slice:
    """Rows of a batch whose texts lie in ``data``; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    batch: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its values; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20, rows: int = 32768) -> Iterator[Slice]:
    """Cut batches so that the texts of a slice take about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), at + rows, batch.num_rows)
            part = batch.slice(at, to - at)
            yield Slice(part, *flat(part.column(column)))
            at = to


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more at the end)."""
    inside = ~parting[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first], end[last] = inside[first], inside[last]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, n of each at least."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = values + np.uint64((seed * BASE + 0x632BE59BD9B4E019) % 2**64)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for every span. Bytes are mapped to 64-bit symbols first."""
    if symbols.dtype == np.uint8:
        symbols = _SYMBOLS[symbols]
    powers, inverse = _grown(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` symbols, by its start; runs may reach from one text into the next."""
    if symbols.dtype == np.uint8:
        symbols = _SYMBOLS[symbols]
    n = len(symbols) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _grown(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * inverse[:n])


def shingles(word_hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words inside one text.

    A text of fewer words, but one at least, has all its words as its one shingle.
    """
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    hashes = windows(word_hashes, size)
    fits = rows[: len(hashes)] == rows[size - 1 :] if len(hashes) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = span_hashes(word_hashes, firsts[short], firsts[short + 1])
    return np.concatenate([rows[: len(hashes)][fits], short]), np.concatenate([hashes[fits], whole])


def distinct(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 48-bit hash and count of every distinct hash of each row, in order; rows stay below 65,536."""
    found, counts = np.unique(rows.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)
    return (found >> np.uint64(48)).astype(np.int64), found & np.uint64(2**48 - 1), counts


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, the place of its smallest; the leftmost of equals.

    The choice depends on the content of the run alone, so equal runs anywhere
    choose the same place within them.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def by_row(rows: np.ndarray, count: int) -> np.ndarray:
    """Offsets of each row's values in arrays sorted by row."""
    return np.searchsorted(rows, np.arange(count + 1))


def listed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the offsets of its lists."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
