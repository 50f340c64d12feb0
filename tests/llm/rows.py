"""Small document tables for tests. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copies string"


def documents(spark, texts, lang=None, source="a"):
    """A documents table with extra columns whose names operators use themselves."""
    rows = [(i, t, lang[i] if lang else None, source[i % len(source)] if source else None, None if t is None else len(t), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(words))


def odd_texts():
    """Null, empty, blank and very short texts, copies, shared passages, a near copy and a long text."""
    passage, base = prose(1, 70), prose(2, 120)
    near = base.split()
    near[60] = "other"
    return [
        None, "", " \n\t", "one", "one", "one two three four five", base, base, " ".join(near), f"{prose(3, 30)} {passage} {prose(4, 9)}",
        f"{passage} {prose(5, 50)}", f"{passage}\n{passage}", prose(6, 30_000), "same line again and again " * 40, "x" * 5000, base,
    ]
