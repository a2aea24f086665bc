"""Repeat lengths against brute force, and the quality rules on clean and repetitive texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketrecon.llm import repetition
from tests.llm.tables import docs, odd_rows, prose


def _brute(words):
    out = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


@pytest.mark.parametrize("seed", range(25))
def test_repeat_lengths_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [[rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(40))] for _ in range(6)]
    words = np.array([w for t in texts for w in t], np.int64)
    owner = np.array([i for i, t in enumerate(texts) for _ in t], np.int64)
    got = repetition.repeat_lengths(words, owner)
    assert got.tolist() == [x for t in texts for x in _brute(t)]


def test_signals_of_a_known_text(spark):
    text = "a b c d\n a b c #x\n a b c d\n\n\xa0"
    row = docs(spark, [(1, text)]).select(repetition.repetition_signals("text").alias("s")).first()["s"]
    # The no-break space is a word; "a b c" occurs three times, "a b c d" is a line twice but for its indent.
    assert row.asDict() == {
        "n_words": 13,
        "word_chars": 14,
        "n_symbols": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 9 + 2,
        "covered_words": 0,
        "longest_repeat": 0,
    }


def test_rules_keep_prose_and_drop_repeats(spark):
    rng = random.Random(1)
    block = prose(rng, 60)
    rows = [
        (1, prose(rng, 400)),
        (2, " ".join([block] * 5)),
        (3, prose(rng, 200) + " " + block + " x " + block),
        (4, prose(rng, 900) + " " + block + " x " + block),
        (5, prose(rng, 49)),
    ]
    assert {r.doc_id for r in repetition.drop_repetitive(docs(spark, rows)).collect()} == {1, 4}


def test_odd_rows_and_extra_columns(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as row", "2 as signals", "3 as s")
    kept = repetition.drop_repetitive(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 4]
    assert repetition.drop_repetitive(table.limit(0)).count() == 0
