"""Find benchmark items in documents by SimHash, even if a few words differ.

For each item that shares a word shingle with a text, windows as long as the item slide
over that place; a text shorter than the item is one window. A window's SimHash is looked
up in a multi-index: the fingerprint is cut into blocks, and a fingerprint within the
radius differs from it by at most ``radius // blocks`` bits in at least one block, so none
within the radius is missed.
Every window found is then compared with the item by its exact weighted shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col

THRESHOLD = 0.8
SHINGLE = 5
BITS = 128
#: Of two texts with similarity 0.8, fingerprints differ by 19 bits on average, with a deviation of 4.
RADIUS = 31
#: Items that are searched in one pass over the documents; this bounds what each task holds.
ITEMS = 20_000
_BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """A row of ``BITS`` values, 1 or -1, for each shingle."""
    raw = np.stack([col.mixed(hashes, i + 1) for i in range(BITS // 64)], 1)
    return np.unpackbits(raw.view(np.uint8).reshape(len(hashes), -1), axis=1).astype(np.int8) * 2 - 1


def _words(part: col.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, made of letters and digits with A-Z lower-cased, and the first of each text."""
    data = col.lowered(part.data)
    starts, ends, firsts = col.words(data, part.offsets, col.NOT_LETTER)
    return col.span_hashes(data, starts, ends), firsts


class ItemIndex:
    """Items by length in words, with their shingles and a multi-index of their fingerprints."""

    def __init__(self, ids: list, texts: list[str], size: int, radius: int):
        self.size, self.radius = size, radius
        batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
        self.lengths: dict[tuple[int, int], dict] = {}
        found: dict[tuple[int, int], list] = {}
        at = 0
        for part in col.slices([batch]):
            hashes, firsts = _words(part)
            for row in range(part.batch.num_rows):
                words = hashes[firsts[row] : firsts[row + 1]]
                if len(words):
                    own = min(size, len(words))
                    found.setdefault((own, len(words)), []).append((ids[at + row], col.windows(words, own)))
            at += part.batch.num_rows
        for key, items in found.items():
            prints = np.stack([np.packbits(_signs(x).sum(0, dtype=np.int64) > 0) for _, x in items])
            # for each block and value, a bit for each item that is near enough there
            near = _BIT_COUNT[np.arange(256, dtype=np.uint8)[None, :, None] ^ prints.T[:, None, :]] <= radius // prints.shape[1]
            self.lengths[key] = {"ids": [i for i, _ in items], "bags": [Counter(x.tolist()) for _, x in items], "prints": prints, "near": np.packbits(near, axis=2)}
        # every shingle with the lengths of the items that have it
        self.seeds = {}
        for own in {k[0] for k in found}:
            pairs = np.unique(np.array([(x, key[1]) for key, items in found.items() if key[0] == own for _, xs in items for x in xs.tolist()], np.uint64), axis=0)
            marks = np.zeros(1 << 20, bool)
            marks[pairs[:, 0] >> np.uint64(44)] = True
            self.seeds[own] = (marks, pairs)

    def search(self, part: col.Slice, threshold: float) -> Iterator[tuple[int, object, int, int, float]]:
        """(row, item, first word, number of words, similarity): the best window of each item in each text."""
        hashes, firsts = _words(part)
        rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        best: dict[tuple[int, object], tuple] = {}
        for own, (marks, pairs) in self.seeds.items():
            shingles = col.windows(hashes, own)
            maybe = np.flatnonzero(marks[shingles >> np.uint64(44)])
            low, high = (np.searchsorted(pairs[:, 0], shingles[maybe], side) for side in ("left", "right"))
            counts = high - low
            place = np.repeat(maybe, counts)
            length = pairs[np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts), 1].astype(np.int64)
            for words in np.unique(length).tolist():
                at = place[length == words]
                texts = np.unique(rows[at[rows[at] == rows[at + own - 1]]])
                counts = firsts[texts + 1] - firsts[texts] - own + 1
                # a shorter text can be as similar as its share of the item's shingles
                short = (counts < words - own + 1) & (counts / (words - own + 1) >= threshold)
                windows = [(firsts[texts[short]], counts[short])]
                # windows that hold a shared shingle begin up to words - own places before it
                steps = np.bincount(np.maximum(at + own - words, 0), minlength=len(rows) + 1)[: len(rows) + 1] - np.bincount(at + 1, minlength=len(rows) + 1)[: len(rows) + 1]
                starts = np.flatnonzero(np.cumsum(steps) > 0)
                starts = starts[starts + words <= len(rows)]
                starts = starts[rows[starts] == rows[starts + words - 1]]
                windows.append((starts, np.full(len(starts), words - own + 1)))
                for starts, counts in windows:
                    for begin in range(0, len(starts), 20_000):
                        some = slice(begin, begin + 20_000)
                        for start, count, item, likeness in self._match(shingles, rows[starts[some]], starts[some], counts[some], (own, words), threshold):
                            row = int(rows[start])
                            key = (row, item)
                            if key not in best or likeness > best[key][-1]:
                                best[key] = (row, self.lengths[own, words]["ids"][item[1]], int(start - firsts[row]), count + own - 1, likeness)
        yield from best.values()

    def _match(self, shingles: np.ndarray, texts: np.ndarray, starts: np.ndarray, counts: np.ndarray, key: tuple[int, int], threshold: float) -> Iterator[tuple]:
        """Windows of ``counts`` shingles within the radius of an item whose weighted shingles are similar enough."""
        if not len(starts):
            return
        items, size = self.lengths[key], key[1] - key[0] + 1
        # sums of signs over the shingles of each window, by differences of running sums
        spread = np.arange(counts.max())
        used = np.unique((starts[:, None] + spread)[spread < counts[:, None]])
        sums = np.zeros((len(used) + 1, BITS), np.int32)
        np.cumsum(_signs(shingles[used]), axis=0, out=sums[1:])
        at = np.searchsorted(used, starts)
        prints = np.packbits(sums[at + counts] - sums[at] > 0, axis=1)
        near = np.bitwise_or.reduce(items["near"][np.arange(prints.shape[1])[None], prints], axis=1)
        window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(items["ids"])))
        distance = _BIT_COUNT[prints[window] ^ items["prints"][item]].sum(1, dtype=np.int64)
        near = np.flatnonzero(distance <= self.radius)
        if len(near):
            # equal windows of a text are as similar, so the first of them is enough
            begin = starts[window[near]]
            low, end = begin.min(), begin + counts[window[near]]
            whole = col.span_hashes(shingles[low : end.max()], begin - low, end - low)
            _, number = np.unique(whole, return_inverse=True)
            cases = np.stack([texts[window[near]], item[near], number], 1)
            near = near[np.sort(np.unique(cases, axis=0, return_index=True)[1])]
        for i in near.tolist():
            start, count = starts[window[i]], int(counts[window[i]])
            bag, other = Counter(shingles[start : start + count].tolist()), items["bags"][item[i]]
            both = sum(min(n, bag[x]) for x, n in other.items() if x in bag)
            likeness = both / (count + size - both)
            if likeness >= threshold:
                yield start, count, (key, int(item[i])), likeness


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE, radius: int = RADIUS, items: int = ITEMS
) -> DataFrame:
    """Where documents hold items of a benchmark.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``similarity`` of the best window for each item found in a document. A
    window has as many words as the item, or all words of a shorter document.
    The similarity is the generalised Jaccard similarity of shingles of ``size`` words,
    weighted by their counts; an item of fewer words is one shingle. Letter case (A-Z) and
    punctuation do not count. Texts and items without words, null ones too, match nothing.
    The documents are read once for every ``items`` items.
    """
    kept = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-kept.count() // items))
    spark, out = docs.sparkSession, None
    for number in range(passes):
        rows = kept.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], size, radius))

        def run(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in col.slices(batches):
                found = list(index.value.search(part, threshold))
                ids = part.batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64()))
                yield pa.record_batch([ids, *(pa.array([x[i] for x in found], pa.float64() if i == 4 else pa.int64()) for i in range(1, 5))], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        out = found if out is None else out.unionByName(found)
    return out
