"""Planted benchmark passages are found where they stand; other documents are left alone."""

from __future__ import annotations

import random

from marketrecon.llm import decontamination
from marketrecon.llm.decontamination import drop_contaminated, find_leaks
from marketrecon.session import settings
from tests.llm.tables import docs, odd_rows, prose


def _planted(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, 20 + i)) for i in range(30)] + [(30, None), (31, "too short"), (32, "")]
    rows = []
    for i in range(60):
        body = prose(rng, 150).split()
        if i < 30:
            passage = items[i][1].split()
            if i % 3 == 1:
                passage[0] = "changed"  # one shingle of many
            if i % 3 == 2:
                passage = passage[: len(passage) // 2]  # half an item is no leak
            body[40:40] = passage
        rows.append((i, " ".join(body).upper() if i % 2 else "\n".join(body)))
    return docs(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")


def test_leaks_are_found_in_place(spark):
    table, items = _planted(spark)
    leaks = find_leaks(table, items).collect()
    assert {r.item_id for r in leaks} == {i for i in range(30) if i % 3 != 2}
    assert {r.start for r in leaks if r.item_id % 3 == 0} == {40}
    # A window that leaves the changed first word out can be as near.
    assert {r.start for r in leaks} <= {40, 41}
    assert {r.similarity for r in leaks if r.item_id % 3 == 0} == {1.0}
    kept = {r.doc_id for r in drop_contaminated(table, items).collect()}
    assert kept == {i for i in range(60) if i >= 30 or i % 3 == 2}


def _weights(words):
    found = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    return {s: len("".join(s)) for s in found}


def _similarity(a, b):
    return sum(a[s] for s in a.keys() & b.keys()) / sum((a | b).values())


def test_leaks_equal_a_search_of_every_window(spark):
    rng = random.Random(11)
    items = [(i, prose(rng, rng.randrange(8, 110))) for i in range(40)]
    rows = []
    for i in range(160):
        words, passage = prose(rng, 60).split(), items[i % 40][1].split()
        for _ in range(rng.randrange(5)):  # lose, add or change words, also near the ends
            at = rng.choice([rng.randrange(len(passage)), rng.randrange(4), len(passage) - rng.randrange(1, 4)])
            passage[at : at + rng.randrange(2)] = ["new"] * rng.randrange(2)
        at = rng.choice([0, 30, 60])
        rows.append((i, " ".join(words[:at] + passage + words[at:])))
    best = {}
    for doc, text in rows:
        words, item = text.split(), doc % 40
        n, known = len(items[item][1].split()), _weights(items[item][1].split())
        windows = [words[s : s + n] for s in range(len(words))]
        similarity = max(_similarity(_weights(w), known) for w in windows if len(w) > 4)
        if similarity >= 0.8:
            best[doc, item] = similarity
    table = docs(spark, rows)
    leaks = find_leaks(table, spark.createDataFrame(items, "item_id bigint, text string"))
    named = table.selectExpr("doc_id", "xxhash64(doc_id, text) as k1").join(leaks, "k1").collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in named} == {k: round(v, 9) for k, v in best.items()}
    assert 40 < len(best) < 140


def test_odd_rows_and_extra_columns(spark):
    _, items = _planted(spark)
    text = items.first().text
    table = docs(spark, odd_rows() + [(9, text), (9, text), (None, text)])
    table = table.selectExpr("*", "1 as row", "2 as k1", "3 as words", "4 as item_id")
    kept = drop_contaminated(table, items)
    assert kept.columns == table.columns and kept.count() == 9
    assert drop_contaminated(table, items.limit(0)).count() == 12
    assert drop_contaminated(table.limit(0), items).count() == 0


def test_texts_are_not_shuffled_to_find_suspects(spark, monkeypatch):
    table, items = _planted(spark)
    plans, stage = {}, decontamination.materialize

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", noted)
    # As with tables too large to be broadcast on their own.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = set(find_leaks(table, items).collect())
        assert "BroadcastHashJoin" in plans["benchmark-texts"] and "SortMergeJoin" not in plans["benchmark-texts"]
        monkeypatch.setattr(decontamination, "BROADCAST_KEYS", 0)
        assert set(find_leaks(table, items).collect()) == found
        assert "SortMergeJoin" in plans["benchmark-texts"]
