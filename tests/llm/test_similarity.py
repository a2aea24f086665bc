"""Groups of linked documents against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from marketrecon.llm import similarity
from tests.llm.tables import docs, odd_rows, prose


def _brute(rows):
    sets = []
    for _, text in rows:
        w = [x for x in (text or "").encode().lower().split()]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {
        rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i]))
        for i in range(len(rows))
    }


def _edited(rng, text, share):
    words = text.split()
    for _ in range(max(1, int(share * len(words)))):
        at = rng.randrange(len(words))
        words[at : at + rng.randrange(2)] = [f"e{rng.randrange(10**6)}"] * rng.randrange(2)
    return " ".join(words)


@pytest.fixture
def few_pivots(monkeypatch):
    """Several rounds, slices and blocks on small tables."""
    for name, value in {"_SLICE": 12, "_BLOCK": 2, "_PIVOTS": 2, "_GROWTH": 2}.items():
        monkeypatch.setattr(similarity, name, value)


def test_groups_equal_all_pairs(spark, tmp_path, few_pivots):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(1, 150)) for _ in range(60)]
    shared = prose(rng, 60)
    for base in range(8):
        for _ in range(rng.choice([1, 3, 12])):
            texts.append(_edited(rng, texts[base], rng.choice([0.01, 0.03, 0.05])))
    texts += [shared + " " + prose(rng, rng.randrange(1, 30)) for _ in range(25)]
    texts += [texts[3], texts[3].upper(), "a b", "A\tb", "a b c", "", " ", None]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = similarity.similarity_groups(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute(rows)


def test_one_of_each_group_stays(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as row", "2 as key", "3 as n", "4 as group", "5 as id")
    kept = similarity.drop_similar(table)
    assert kept.columns == table.columns
    # Without words: two nulls, an empty and a blank text. The plain text occurs three times.
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6]
    assert similarity.drop_similar(table.limit(0)).count() == 0
