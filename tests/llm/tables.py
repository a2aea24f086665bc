"""Small document tables for the operators' tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def docs(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source) as a document table."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_rows():
    """Null ids and texts, an empty and a blank text, repeated rows, one very long text."""
    rng = random.Random(3)
    long = prose(rng, 60_000, 10**9)
    plain = prose(rng, 120)
    return [
        (None, None),
        (None, plain),
        (1, ""),
        (2, " \t\n "),
        (3, plain),
        (3, plain),
        (4, long),
        (5, "one two"),
        (6, None, None),
    ]
