"""Conversation repair against a search over all edits, and its digest columns. All chat turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import groupby

from sprocket.llm import conversations as conv

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """Least (cost, audit) by trying every edit, with up to two insertions before each message and at the end."""
    best = {("", ""): 0}  # roles so far and audit: cost
    for role, fault in messages:
        best = _insertions(best)
        new = {}
        for (roles, audit), cost in best.items():
            options = [(roles, "D", 3)]
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                options += [(roles + role, "K", extra), (roles + "u", "R", 2 + extra), (roles + "a", "R", 2 + extra)]
            for now, edit, more in options:
                key = (now, audit + edit)
                if re.fullmatch(r"s?(ua)*u?", now) and cost + more < new.get(key, 99):
                    new[key] = cost + more
        best = new
    return min((cost, audit) for (roles, audit), cost in _insertions(best).items() if GOOD.fullmatch(roles))


def _insertions(best):
    for _ in range(2):
        for (roles, audit), cost in list(best.items()):
            for role in "ua":
                key = (roles + role, audit + "I")
                if re.fullmatch(r"s?(ua)*u?", key[0]) and cost + 2 < best.get(key, 99):
                    best[key] = cost + 2
    return best


def runs_of(messages):
    return [(*key, len(list(rows))) for key, rows in groupby(messages)]


def test_edits_are_the_cheapest_and_first_of_the_alphabet():
    rng = random.Random(3)
    for _ in range(300):
        messages = [(rng.choice("suuaa "), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(rng.randrange(5))]
        cost, edits = conv.repairs(runs_of(messages))
        assert (cost, "".join(edit for edit, _ in edits)) == cheapest(messages), messages


def test_powers_pass_over_long_runs():
    cost, edits = conv.repairs([("u", None, 100_000)])
    assert cost == 100_000 and "".join(edit for edit, _ in edits) == "KR" * 50_000


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Bye"),
    (2, 0, "user", None), (2, None, "assistant", "Yes."), (2, 1, "assistant", "Yes."), (2, 1, None, "What?"),
    (3, 4, "user", "Same."), (3, 4, "user", "Same."), (None, 1, "user", "No id."),
]


def test_audit_of_small_conversations(spark):
    messages = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, place string")
    out = {r.conv_id: tuple(r)[1:] for r in conv.audit_conversations(messages).collect()}
    # the last turn is cut off: it costs the same to delete it (3) as to keep it (1) and insert an answer (2)
    said = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert out[1] == (2, 0, 0, 1, 0, 3, "KKKD", sha256(said.encode()).hexdigest())
    assert out[2] == (0, 1, 1, 0, 2, 10, "RDRD", sha256(b"user:Yes.\nassistant:What?").hexdigest())
    assert out[3] == (0, 0, 1, 0, 1, 5, "KDI", sha256(b"user:Same.\nassistant:").hexdigest())
    assert set(out) == {1, 2, 3, None}
    rows = conv.repair_conversations(messages).where("conv_id = 1").orderBy("place").collect()
    assert [(r.edit, r.role) for r in rows] == [("K", "system"), ("K", "user"), ("K", "assistant"), ("D", None)]


def test_no_messages(spark):
    assert conv.audit_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
