"""Find windows of symbols that occur more than once in a corpus, without comparing texts pairwise.

Each window of ``width`` symbols has an anchor: of all runs of ``core`` symbols in it,
the one with the smallest hash. Equal windows have equal anchors at the same place, so
only runs of windows with a recurring anchor can repeat. These runs, called passages,
are gathered by their anchor and compared there; everything else is left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col
from sprocket.llm.rows import one_row_each

#: Finds the symbols of a slice: hashes or bytes, and where each text begins in them.
Symbols = Callable[[col.Slice], tuple[np.ndarray, np.ndarray]]
#: Bytes of text and rows of passages that a task works on at a time; its arrays take many times as much.
TEXT_AT_ONCE = 1 << 20
PASSAGES_AT_ONCE = 2048


def passages(symbols: np.ndarray, firsts: np.ndarray, width: int, core: int) -> tuple[np.ndarray, ...]:
    """Every run of window starts with one anchor: text, hash of the anchor, its place, first and last start."""
    hashes = col.windows(symbols, core)
    chosen = col.anchors(hashes, width - core + 1)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    starts = np.flatnonzero(rows[: len(chosen)] == rows[width - 1 :]) if len(chosen) else np.zeros(0, np.int64)
    chosen = chosen[starts]
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(rows[starts], prepend=-1) != 0))
    last = np.append(new[1:], len(starts)) - 1 if len(new) else new
    return rows[starts[new]], hashes[chosen[new]], chosen[new], starts[new], starts[last]


def recurring(docs: DataFrame, symbols: Symbols, width: int, core: int, often: int) -> DataFrame:
    """``doc_id`` and the sorted ``runs`` of window starts whose anchor occurs again.

    A run has its ``anchor``, its ``first`` start, counted in symbols from the start of the
    text, how many starts follow (``more``), how far the anchor is from the first (``place``),
    and ``hot``, set if the anchor occurs more than ``often`` times. Counts are summed before
    they are shuffled, and the join may split a frequent anchor over many tasks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches, limit=TEXT_AT_ONCE):
            found, firsts = symbols(part)
            rows, anchor, place, first, last = passages(found, firsts, width, core)
            packed = (first - firsts[rows]) << 24 | (last - first) << 12 | (place - first)
            yield pa.record_batch([part.batch.column("doc_id").take(pa.array(rows)), pa.array(anchor.view(np.int64)), pa.array(packed)], ["doc_id", "anchor", "packed"])

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, anchor long, packed long")
    # grouped by a struct, the counts are not yet dealt out as the join needs them; only a
    # join between two fresh shuffles can be split where an anchor is frequent
    again = found.groupBy(F.struct("anchor").alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key.anchor", (F.col("n") > often).alias("hot"))
    return found.join(again, "anchor").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("packed", "anchor", "hot"))).alias("runs"))


def flat_runs(part: col.Slice) -> dict[str, np.ndarray]:
    """The runs of all texts of a slice: ``row``, ``anchor``, ``first``, ``last``, ``place`` (from the text's start) and ``hot``."""
    rows, values = flat_lists(part.batch.column("runs"))
    packed = values.field("packed").to_numpy()
    first = packed >> 24
    return {
        "row": rows, "anchor": values.field("anchor").to_numpy(), "first": first, "last": first + (packed >> 12 & 4095),
        "place": first + (packed & 4095), "hot": values.field("hot").to_numpy(zero_copy_only=False),
    }


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The values of a list column, and the row of each; a null list has none."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def texts_once(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first_id`` (the smallest id with the same text) and ``copies`` for every text that is not null."""
    marked = docs.where(F.col("text").isNotNull()).select("doc_id", F.sha2("text", 256).alias("same"))
    each = marked.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return marked.join(each, "same").select("doc_id", "first_id", "copies")


PASSAGE = "anchor long, doc_id long, first int, last int, place int, n int, content binary"


def passage_rows(part: col.Slice, symbols: np.ndarray, firsts: np.ndarray, width: int, cut: Callable[[np.ndarray, np.ndarray], list[bytes]]) -> pa.RecordBatch:
    """The passages of a slice as rows of :data:`PASSAGE`, equal ones as one with their count ``n``.

    The row of equal passages names the one of the smallest id and start. ``cut`` gives
    the content between two symbols. A passage with a hot anchor becomes a row for each of
    its windows instead, with the hash of the window as its anchor and no content, so that
    no task gets all passages of a frequent anchor.
    """
    runs = flat_runs(part)
    ids = part.batch.column("doc_id").to_numpy()
    begin, hot = firsts[runs["row"]], runs["hot"].astype(bool)
    first, last = runs["first"] + begin, runs["last"] + begin
    counts = (last - first + 1)[hot]
    single = np.repeat(first[hot], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = col.windows(symbols, width)
    row = np.concatenate([runs["row"][~hot], np.repeat(runs["row"][hot], counts)])
    a, b = np.concatenate([first[~hot], single]), np.concatenate([last[~hot], single])
    anchor = np.concatenate([runs["anchor"][~hot].view(np.uint64), hashes[single]])
    place = np.concatenate([(runs["place"] - runs["first"])[~hot], np.zeros(len(single), np.int64)])
    whole = col.span_hashes(symbols, a, b + width)
    order = np.lexsort((a, ids[row], whole, anchor))
    new = np.flatnonzero((np.diff(anchor[order], prepend=anchor[order][:1] + np.uint64(1)) != 0) | (np.diff(whole[order], prepend=whole[order][:1] + np.uint64(1)) != 0))
    n = np.diff(np.append(new, len(order)))
    kept = order[new]
    full = kept < (~hot).sum()
    content = np.full(len(kept), None, object)
    content[full] = cut(a[kept[full]], b[kept[full]] + width)
    offset = firsts[row[kept]]
    return pa.record_batch([
        pa.array(anchor[kept].view(np.int64)), pa.array(ids[row[kept]]), pa.array((a[kept] - offset).astype(np.int32)), pa.array((b[kept] - offset).astype(np.int32)),
        pa.array(place[kept].astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(content, pa.binary()),
    ], ["anchor", "doc_id", "first", "last", "place", "n", "content"])


def groups(batches: Iterable[pa.RecordBatch], rows: int = PASSAGES_AT_ONCE) -> Iterator[pa.Table]:
    """Rows sorted by ``anchor``, cut into tables that hold whole groups and about ``rows`` rows each."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(at, rows) for b in batches for at in range(0, b.num_rows, rows)):
        keys = batch.column("anchor").to_numpy()
        if held and held[-1].column("anchor")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))[-1]) if keys[0] != keys[-1] else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def ranges(doc_ids: np.ndarray, starts: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    """``doc_id``, ``first`` and ``last`` of the runs of consecutive starts with ``keep`` set."""
    doc_ids, starts = doc_ids[keep], starts[keep]
    new = np.flatnonzero((np.diff(doc_ids, prepend=doc_ids[:1] - 1) != 0) | (np.diff(starts, prepend=starts[:1] - 2) != 1))
    last = np.append(new[1:], len(starts)) - 1 if len(new) else new
    return pa.record_batch([pa.array(doc_ids[new]), pa.array(starts[new].astype(np.int32)), pa.array(starts[last].astype(np.int32))], ["doc_id", "first", "last"])


def unrolled(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every window start of the passages in a table."""
    first, last = table["first"].to_numpy().astype(np.int64), table["last"].to_numpy().astype(np.int64)
    counts = last - first + 1
    rows = np.repeat(np.arange(len(first)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + first[rows]


def repeated_starts(part: col.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of ranges of starts in ``runs``; and a sign, -1 for those in ``kept``."""
    runs = flat_runs(part)
    rows, kept = flat_lists(part.batch.column("kept"))
    return (
        np.concatenate([runs["row"], rows]),
        np.stack([np.concatenate([runs["first"], kept.field("first").to_numpy()]), np.concatenate([runs["last"], kept.field("last").to_numpy()])]),
        np.concatenate([np.ones(len(runs["row"]), np.int64), np.full(len(rows), -1)]),
    )


def covered(firsts: np.ndarray, part: col.Slice, width: int) -> np.ndarray:
    """Flags for all symbols of a slice, set where a window covers them that starts in ``runs`` but not in ``kept``."""
    rows, (first, last), sign = repeated_starts(part)
    steps = np.zeros(firsts[-1] + width + 1, np.int64)
    np.add.at(steps, firsts[rows] + first, sign)
    np.add.at(steps, firsts[rows] + last + 1, -sign)
    starts = np.cumsum(np.cumsum(steps) > 0)
    ends = np.concatenate([np.zeros(width, np.int64), starts[:-width]])
    return (starts - ends)[: firsts[-1]] > 0


def find_repeats(docs: DataFrame, symbols: Symbols, cut: Callable, compare: Callable[[pa.Table], pa.RecordBatch], width: int, core: int, often: int) -> DataFrame:
    """``doc_id``, ``text``, ``copies``, ``first_id``, ``runs`` and ``kept`` of every document.

    Texts that occur several times are searched once. Rows with one id are one document, with the
    smallest of their texts, and all of them come back. Rows without an id are left out.
    ``compare`` gets the passages of whole groups and returns the ranges of window starts that
    are to stay.
    """
    # with ids that are never null, all joins below read one shuffle of the texts
    docs, again = one_row_each(docs)
    same = texts_once(docs).checkpoint()
    once = docs.join(same.where("doc_id = first_id").select("doc_id"), "doc_id")
    runs = recurring(once, symbols, width, core, often)

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in col.slices(batches, limit=TEXT_AT_ONCE):
            found, firsts = symbols(part)
            yield passage_rows(part, found, firsts, width, cut(part))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            yield compare(table)

    found = docs.join(runs, "doc_id").mapInArrow(emit, PASSAGE)
    kept = found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(judge, "doc_id long, first int, last int")
    kept = kept.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("kept"))
    marked = docs.join(runs, "doc_id", "left").join(kept, "doc_id", "left").join(same, "doc_id", "left")
    if again.head(1):
        marked = marked.join(again, "doc_id", "left").withColumn("row", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(1))))).drop("row", "n")
    return marked
