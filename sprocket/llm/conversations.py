"""Repair conversations whose turns are missing, repeated, empty, cut off or out of order.

A good conversation may begin with a system message; then user and assistant take turns, and
the assistant has the last word. The cheapest edits that lead there are found by dynamic
programming over four states: nothing said yet, or the role that spoke last. What one message
can do is a matrix of least costs between the states. Equal consecutive messages (same role,
same fault) form a run, and powers of its matrix pass over a run of any length in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: States: nothing said yet, or the first letter of the role that spoke last; and who may speak next.
_STATES = ("", "s", "u", "a")
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_NEVER = float("inf")
Costs = tuple[float, ...]


def _edits(state: str, role: str, fault: str | None) -> Iterator[tuple[str, int, str]]:
    """What can be done with a message in a state: edit, cost and next state, by letter of the edit."""
    extra = CUT_OFF if fault == TRUNCATED else 0
    yield "D", DELETE, state
    if fault in (None, TRUNCATED):
        if role == _NEXT[state] or (role == "s" and state == ""):
            yield "K", extra, role
        yield "R", REROLE + extra, _NEXT[state]


def _inserted(after: Costs) -> Costs:
    """Least costs if messages may be inserted first; more than two never pay, as they lead back."""
    for _ in range(2):
        after = tuple(min(after[i], INSERT + after[_STATES.index(_NEXT[s])]) for i, s in enumerate(_STATES))
    return after


#: Costs from each state at the end of a conversation, which is empty or ends with the assistant.
_END = _inserted((0, _NEVER, _NEVER, 0))


@cache
def _power(role: str, fault: str | None, exponent: int) -> tuple[Costs, ...]:
    """Least costs between all states over ``2**exponent`` equal messages."""
    if exponent:
        half = _power(role, fault, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in range(4)) for j in range(4)) for i in range(4))
    to = []
    for target in range(4):
        after = tuple(0 if i == target else _NEVER for i in range(4))
        to.append(_inserted(tuple(min(cost + after[_STATES.index(new)] for _, cost, new in _edits(s, role, fault)) for s in _STATES)))
    return tuple(zip(*to, strict=True))


def _before(role: str, fault: str | None, count: int, after: Costs) -> Costs:
    """Least costs from each state before ``count`` equal messages, given those after them."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            step = _power(role, fault, exponent)
            after = tuple(min(step[i][j] + after[j] for j in range(4)) for i in range(4))
    return after


def _choose(state: str, after: Costs, message: tuple[str, str | None] | None) -> tuple[str, str]:
    """The next edit on the cheapest way and the state it leads to; the first letter of the alphabet wins a tie."""
    rest = after if message is None else _before(*message, 1, after)
    options = [("I", INSERT + rest[_STATES.index(_NEXT[state])], _NEXT[state])]
    if message:
        options += [(edit, cost + after[_STATES.index(new)], new) for edit, cost, new in _edits(state, *message)]
    edit, _, new = min(options, key=lambda x: (x[1], x[0]))
    return edit, new


_chosen = cache(_choose)


def repairs(runs: list[tuple[str, str | None, int]]) -> tuple[int, Iterator[tuple[str, str]]]:
    """The least cost of repairing a conversation, and its edits with the role of each message after them.

    ``runs`` gives the first letter of a role, the fault and the number of equal consecutive messages.
    """
    behind = [_END]
    for run in reversed(runs):
        behind.append(_before(*run, behind[-1]))
    behind.reverse()

    def unroll() -> Iterator[tuple[str, str]]:
        state = ""
        for (role, fault, count), after in zip(runs, behind[1:], strict=True):
            for left in range(count - 1, -1, -1):
                rest, edit = _before(role, fault, left, after), "I"
                least = min(rest)  # only differences matter, so few cases occur and the cache stays small
                rest = tuple(x - least for x in rest)
                while edit == "I":
                    edit, state = _chosen(state, rest, (role, fault))
                    yield edit, state
        while state not in ("", "a"):
            edit, state = _chosen(state, _END, None)
            yield edit, state

    return int(behind[0][0]), unroll()


def with_faults(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, ``fault`` (or null) and ``place``, 1, 2, 3 and so on in each conversation.

    Messages of a turn are ordered by role and text. A conversation stays in one partition,
    where Spark sorts it on disk if need be.
    """
    messages = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", BLANK).when(F.col("again"), DUPLICATE).when(~said.isin(".", "!", "?"), TRUNCATED)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again"))
    return messages.repartition("conv_id").withColumn("again", again).withColumn("fault", fault).withColumn("place", place).drop("again")


def _streamed(messages: DataFrame) -> DataFrame:
    """Every conversation twice, first without texts: the edits are known before the texts pass."""
    def only(passing: int, column: str) -> Column:
        return F.when(F.col("pass") == passing, F.col(column)).alias(column)

    twice = with_faults(messages).withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    return twice.select("conv_id", "pass", "place", "turn", "role", "fault", only(1, "text")).sortWithinPartitions("conv_id", "pass", "place")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


class _Summary:
    """Counts over the messages of one conversation, in order, and their runs."""

    def __init__(self) -> None:
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.turns = None
        self.illegal, self.before = 0, None
        self.runs: list[tuple[str, str | None, int]] = []

    def add(self, row: dict) -> None:
        role, fault, turn = row["role"][:1], row["fault"], row["turn"]
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, (self.turns or 0) + 1
        self.illegal += self.before is not None and self.before + role not in ("su", "ua", "au")
        self.before = role
        if self.runs and self.runs[-1][:2] == (role, fault):
            self.runs[-1] = (role, fault, self.runs[-1][2] + 1)
        else:
            self.runs.append((role, fault, 1))

    @property
    def gaps(self) -> int:
        return 0 if self.turns is None else self.last - self.first + 1 - self.turns


def _repaired(rows: Iterator[dict], edits: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str | None, str | None]]:
    """Edit, role and text of every message, with nulls for deleted ones."""
    for edit, state in edits:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            yield edit, None, None
        else:
            yield edit, row["role"] if edit == "K" else ROLES[state], row["text"] if row else ""


def _read(rows: Iterator[dict]) -> tuple[_Summary, Iterator[dict]]:
    """The summary of a conversation from its first pass, and the rows of the second."""
    summary = _Summary()
    for row in rows:
        if row["pass"]:
            return summary, (x for part in ([row], rows) for x in part)
        summary.add(row)
    return summary, iter(())


_MESSAGE = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
_AUDIT = {
    "conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
    "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


def _schema(kinds: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in kinds.items())


def _batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1024)):
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*held, strict=True), kinds.values(), strict=True)], list(kinds))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired messages: ``conv_id``, ``place``, ``edit``, ``role`` and ``text``.

    Messages are taken by ``turn`` (nulls first), then role and text; a null role or text reads
    as one space. ``edit`` is K (kept), R (given another role), I (inserted, with empty text)
    or D (deleted, with null role and text). Blank messages and those whose role and text came
    before are always deleted. The edits cost least: deleting 3, another role or inserting 2,
    and 1 for each message that stays though it does not end with ``.``, ``!`` or ``?``. Of
    equally cheap ways, the one whose edits come first in the alphabet is taken.
    """

    def mended(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, messages in _conversations(batches):
            summary, rest = _read(messages)
            for place, row in enumerate(_repaired(rest, repairs(summary.runs)[1]), 1):
                yield conv_id, place, *row

    return _streamed(messages).mapInArrow(lambda batches: _batches(mended(batches), _MESSAGE), _schema(_MESSAGE))


def audit_conversations(messages: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how :func:`repair_conversations` mends it, one row for each.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the messages by their first fault; ``illegal`` the
    neighbours whose roles do not follow each other. ``cost`` and ``audit`` are the cost and the
    letters of the edits, and ``repaired_sha256`` is the digest of the repaired messages as
    ``role:text`` lines. Texts pass by one at a time, so a conversation may have any length.
    """

    def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, messages in _conversations(batches):
            summary, rest = _read(messages)
            cost, edits = repairs(summary.runs)
            digest, audit, parting = sha256(), [], ""
            for edit, role, text in _repaired(rest, edits):
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{parting}{role}:{text}".encode())
                    parting = "\n"
            yield conv_id, summary.gaps, *summary.faults.values(), summary.illegal, cost, "".join(audit), digest.hexdigest()

    return _streamed(messages).mapInArrow(lambda batches: _batches(audited(batches), _AUDIT), _schema(_AUDIT))
