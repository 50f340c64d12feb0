"""Language identification that labels spans of mixed-language text.

Every word has a score for each language: the log probability of its byte
trigrams in that language. The script of a word narrows the languages that it may
belong to. Viterbi decoding over the words of a text, with a penalty for each
switch, then labels spans, so one borrowed word does not count as a new language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.llm import columnar as col

UNKNOWN = "und"
GRAMS = 1 << 16
SWITCH = 12.0
#: Smallest share of a language's letters that a script must have to count as its script.
SCRIPT_SHARE = 0.01
#: Scripts by the first byte of a letter in UTF-8. 0 stands for bytes that tell nothing.
SCRIPTS = (
    (1, 0xD5, 0xD5), (1, 0xDC, 0xDF), (1, 0xE1, 0xE1),  # Armenian, Syriac, Georgian, Ethiopic and others
    (2, 0x41, 0x5A), (2, 0x61, 0x7A), (2, 0xC3, 0xCA),  # Latin
    (3, 0xCD, 0xCF),  # Greek
    (4, 0xD0, 0xD4),  # Cyrillic
    (5, 0xD6, 0xD7),  # Hebrew
    (6, 0xD8, 0xDB),  # Arabic
    (7, 0xE0, 0xE0),  # Indic and Thai
    (8, 0xE3, 0xE3),  # Kana
    (9, 0xE4, 0xE9),  # Han
    (10, 0xEA, 0xED),  # Hangul
)
#: First bytes that letters of script 1 share with signs, and the second bytes of these letters.
FURTHER = ((0xE2, 0xB0, 0xB7), (0xEF, 0xA4, 0xB7), (0xEF, 0xBA, 0xBB), (0xEF, 0xBD, 0xBE), (0xF0, 0x90, 0x9E), (0xF0, 0xA0, 0xB3))
_SCRIPT = np.zeros(256, np.uint8)
for _code, _low, _high in SCRIPTS:
    _SCRIPT[_low : _high + 1] = _code
_MIX = np.random.default_rng(3).integers(0, GRAMS, (3, 256)).astype(np.uint16)


@dataclass
class LanguageModel:
    """``scores[gram, language]`` are log probabilities; ``uses[script, language]`` says who writes in what."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _grams(part: col.Slice) -> tuple[np.ndarray, ...]:
    """Trigram of every byte inside a word, the first byte of each word among them, scripts, and words by text."""
    data = col.lowered(part.data)
    starts, ends, firsts = col.words(data, part.offsets, col.NOT_LETTER)
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[starts], after[ends - 1] = 0x20, 0x20
    inside = ~col.NOT_LETTER[data]
    grams = (_MIX[0][before] ^ _MIX[1][data] ^ _MIX[2][after])[inside]
    lengths = ends - starts
    scripts = _SCRIPT[data]
    for lead, low, high in FURTHER:
        at = np.flatnonzero(data == lead)
        scripts[at[(after[at] >= low) & (after[at] <= high)]] = 1
    return grams, np.cumsum(lengths) - lengths, scripts[inside], firsts


def learn(docs: DataFrame) -> LanguageModel:
    """Count trigrams and scripts per language over all rows of ``docs`` with a ``text`` and a ``lang``.

    The counts are summed by Spark; what reaches the driver is one row for each
    language and trigram, at most 65,546 for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part in col.slices(batches):
            grams, at, scripts, firsts = _grams(part)
            names = part.batch.column("lang").to_pylist()
            known = {name: i for i, name in enumerate(sorted(set(names)))}
            code = np.array([known[x] for x in names])
            ends = np.append(at, len(grams))[firsts]
            of = np.repeat(code, np.diff(ends))
            wide = GRAMS + 16
            counts = np.bincount(of * wide + grams, minlength=len(known) * wide) + np.bincount(of * wide + GRAMS + scripts, minlength=len(known) * wide)
            for name, i in known.items():
                held[name] = held.get(name, 0) + counts[i * wide : (i + 1) * wide]
        for name, counts in held.items():
            found = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(counts[found])], ["lang", "gram", "n"])

    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(set(counts["lang"]))
    table = np.zeros((GRAMS + 16, len(names)))
    table[counts["gram"], counts["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int)] = counts["n"]
    grams, scripts = table[:GRAMS] + 0.1, table[GRAMS:].copy()
    scripts[0] = 0
    return LanguageModel(names, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def word_scores(part: col.Slice, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score of every word for every language, its length in bytes, the first word of each text, and its share of letters in a known script."""
    grams, at, scripts, firsts = _grams(part)
    if not len(at):
        return np.zeros((0, len(model.languages)), np.float32), at, firsts, np.zeros(len(firsts) - 1)
    bounds = np.append(at, len(grams))[firsts]
    letters, known = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (scripts > 0, model.uses.any(1)[scripts]))
    scores = np.empty((len(at), len(model.languages)), np.float32)
    for i in range(scores.shape[1]):
        scores[:, i] = np.add.reduceat(np.ascontiguousarray(model.scores[:, i])[grams], at)
    script = np.maximum.reduceat(scripts, at)
    fits = model.uses[script]
    some = fits.any(1)
    scores[some] = np.where(fits[some], scores[some], scores[some].min(1, keepdims=True) - 2 * SWITCH)
    scores[~some] = 0  # digits, or a script that no known language uses
    return scores, np.diff(np.append(at, len(grams))), firsts, known / np.maximum(letters, 1)


def viterbi(scores: np.ndarray, firsts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of every word, with a penalty for each change; all texts advance word by word together."""
    labels = np.zeros(len(scores), np.uint16)
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin = firsts[:-1][order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    if not len(active):
        return labels
    best, leads, jumps = scores[begin[: active[0]]], np.zeros(len(scores), np.uint16), np.zeros(scores.shape, bool)
    for t, m in enumerate(active[1:], 1):
        now, at = best[:m], begin[:m] + t
        lead = now.argmax(1)
        floor = now[np.arange(m), lead][:, None] - switch
        leads[at], jumps[at] = lead, now < floor
        best[:m] = np.maximum(now, floor) + scores[at]
    final = best.argmax(1).astype(np.uint16)
    state = final.copy()
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = begin[:m] + t
        labels[at] = state[:m]
        if t:
            state[:m] = np.where(jumps[at, state[:m]], leads[at], state[:m])
    return labels


def identify(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``spans`` and ``in_script`` of every text.

    ``lang_pred`` is the language with most letters, ``score`` its share of them.
    ``spans`` lists the number of the first word (runs of letters and digits) and the
    language of each span. ``in_script`` is the share of letters in a script that a learned
    language uses; where it is near 0, ``lang_pred`` says nothing. Null texts, texts without
    a letter, and all texts when no language was learned are ``und`` with score 0, no spans
    and ``in_script`` 0.
    """
    names = np.array([*model.languages, UNKNOWN])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], 0
        for part in col.slices(batches):
            letters = [part.batch.column("doc_id"), lettered(part), *word_scores(part, shared.value)] if model_size else [part.batch.column("doc_id"), lettered(part), np.zeros((0, 1), np.float32), np.zeros(0, int), np.zeros(len(part.offsets), int), np.zeros(len(part.offsets) - 1)]
            held.append(letters)
            room += len(part.data)
            if room > 12 << 20:
                yield decoded(held)
                held, room = [], 0
        if held:
            yield decoded(held)

    model_size = len(model.languages)

    def decoded(held: list) -> pa.RecordBatch:
        ids, some = pa.concat_arrays([x[0] for x in held]), np.concatenate([x[1] for x in held])
        scores, lengths = np.concatenate([x[2] for x in held]), np.concatenate([x[3] for x in held])
        shift = np.cumsum([0, *(len(x[2]) for x in held)])
        firsts = np.concatenate([*(x[4][:-1] + s for x, s in zip(held, shift)), shift[-1:]])
        labels, rows = viterbi(scores, firsts, switch), np.repeat(np.arange(len(ids)), np.diff(firsts))
        size = max(model_size, 1)
        weight = np.bincount(rows * size + labels, lengths, len(ids) * size).reshape(-1, size)
        total, best = weight.sum(1), weight.argmax(1)
        known = some & (total > 0) & (model_size > 0)
        turn = np.flatnonzero(known[rows] & ((np.diff(rows, prepend=-1) != 0) | (np.diff(labels.astype(int), prepend=-1) != 0)))
        spans = pa.StructArray.from_arrays([pa.array((turn - firsts[rows[turn]]).astype(np.int64)), pa.array(names[labels[turn]].tolist(), pa.string())], ["word", "lang"])
        return pa.record_batch([
            ids, pa.array(np.where(known, names[best], UNKNOWN).tolist(), pa.string()),
            pa.array(np.where(known, weight.max(1) / np.maximum(total, 1), 0.0)),
            pa.ListArray.from_arrays(pa.array(col.by_row(rows[turn], len(ids)).astype(np.int32)), spans),
            pa.array(np.where(known, np.concatenate([x[5] for x in held]), 0.0)),
        ], ["doc_id", "lang_pred", "score", "spans", "in_script"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<word: long, lang: string>>, in_script double")


_ASCII_LETTER = ~col.NOT_LETTER
_ASCII_LETTER = _ASCII_LETTER & ~col.byte_mask((0x30, 0x39), (0x80, 0xFF))


def lettered(part: col.Slice) -> np.ndarray:
    """Whether each text has a letter of any script."""
    sums = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(_ASCII_LETTER[part.data], out=sums[1:])
    found = np.diff(sums[part.offsets]) > 0
    for row in np.flatnonzero(~found & (np.diff(part.offsets) > 0)):
        found[row] = any(x.isalpha() for x in part.text(row).decode(errors="replace"))
    return found


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict all of them.

    A document is held out of the learning when the CRC-32 of its id, as text, is
    divisible by 5. Returns the columns of :func:`identify` up to ``spans``, and the flag ``held_out``.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    out = identify(docs, learn(docs.where(fold != 0)))
    return out.select("doc_id", (F.coalesce(fold, F.lit(0)) == 0).alias("held_out"), "lang_pred", "score", "spans")
