"""Targets against step-by-step sharing, and the mix's words against the targets."""

from __future__ import annotations

import random

import pytest

from marketrecon.llm import mixing
from tests.llm.tables import docs, odd_rows, prose


def _targets(sizes):
    """Share by weight; whoever is above three times its size stops there, the rest goes on."""
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes))}
    out, left, active = {}, float(sum(sizes.values())), set(sizes)
    while active:
        level = left / sum(weight[s] for s in active)
        over = {s for s in active if 3 * sizes[s] < level * weight[s]}
        if not over:
            return out | {s: level * weight[s] for s in active}
        for s in over:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        active -= over
    return out


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"={c}": rng.choice([0, 3, 50, 1000, 90000]) + seed for c in "abcdefghij"}
    table = spark.createDataFrame(list(sizes.items()), "key string, source_size bigint")
    got = {r.key: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(_targets(sizes))


def test_taken_words_meet_targets_and_repeat(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randrange(1, 60)), rng.choice("aaaaaabbc")) for i in range(3000)]
    table = docs(spark, rows)
    mixed = mixing.mix(table).select("row.doc_id", "row.source", "size", "target", "repeats").collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert sum(r["size"] * r.repeats for r in own) == pytest.approx(own[0].target, abs=60)
    assert max(r.repeats for r in mixed) <= 3
    again = mixing.mix(table.repartition(5)).select("row.doc_id", "repeats").collect()
    assert {r.doc_id: r.repeats for r in again} == {r.doc_id: r.repeats for r in mixed}


def test_odd_rows_and_extra_columns(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as row", "2 as key", "3 as size", "4 as hash")
    mixed = mixing.mix(table)
    assert mixed.count() == 9
    assert {r["size"] for r in mixed.where("row.text is null").collect()} == {0}
    assert mixing.mixed_documents(table).columns == table.columns
    assert mixing.mix(table.limit(0)).count() == 0
