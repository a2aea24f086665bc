"""Proofs against a tree built in plain Python, and what a changed row does to them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketrecon.llm.manifest import FANOUT, folded, leaf_digest, proof_digest, prove
from tests.llm.tables import docs, odd_rows


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = [None if v is None else str(v) for v in row]
    return _digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(level):
    """The root over digests, and for each of them those beside its way up."""
    beside, below = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        above, inside = [], []
        for at in range(0, len(level), FANOUT):
            run = level[at : at + FANOUT]
            for k in range(len(run)):
                for i in below[at + k]:
                    beside[i] += run[:k] + run[k + 1 :]
            above.append(_digest(*run))
            inside.append([i for part in below[at : at + FANOUT] for i in part])
        level, below = above, inside
    return level[0], beside


def _expected(rows):
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append((r.doc_id is not None, r.doc_id or 0, _leaf(r)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(sources[s])]) for s in names]
    root, above = _tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, _digest(*own, *way))
        for s, (subroot, beside), way in zip(names, trees, above)
        for (*_, leaf), own in zip(sorted(sources[s]), beside)
    )


def _many_sources():
    # One large source, and more sources than one node of the topmost tree holds.
    rows = [(i * 7 % 601, f"text {i}", "big") for i in range(600)]
    return rows + [(i, f"Größe {i}", f"ß{i % 19}") for i in range(40)] + [(9, "x", None)]


@pytest.mark.parametrize("rows", [_many_sources(), odd_rows(), odd_rows()[4:6], [(1, "alone")]])
def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    table = docs(spark, rows).select("doc_id", "source", "lang", "n_chars", "text")
    proofs = prove(table)
    got = proofs.select("leaf", "subroot", "root", proof_digest(F.col("path"))).collect()
    assert sorted(map(tuple, got)) == _expected(table.collect())
    assert proofs.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_any_changed_value_breaks_its_proof(spark):
    table = docs(spark, _many_sources())
    for name in ("doc_id", "n_chars", "text", "lang"):
        changed = F.lit(None) if name == "lang" else F.concat(F.col(name).cast("string"), F.lit("0"))
        proofs = prove(table.withColumn("found", leaf_digest(**{name: changed})), keep=["found"])
        assert proofs.where(folded(F.col("kept.found"), F.col("path")) == F.col("root")).isEmpty()


def test_extra_columns_and_empty_table(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as leaf", "2 as pos", "3 as tree", "4 as n", "5 as kept")
    proofs = prove(table, keep=["leaf", "pos", "kept"])
    assert proofs.count() == 9 and proofs.select("kept.*").columns == ["doc_id", "leaf", "pos", "kept"]
    assert prove(table.limit(0)).isEmpty()
