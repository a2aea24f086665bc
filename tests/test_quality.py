"""Key violations (and strict mode), dangling references and rejected rows."""

from __future__ import annotations

import pytest
from marketrecon.operators import quality as Q


def test_key_violations_count_rows_and_distinct_versions(spark):
    df = spark.createDataFrame(
        [("k1", "a"), ("k1", "a"), ("k1", "b"), ("k2", "a"), (None, "a")], "key string, v string"
    )
    got = {r["key_value"]: (r["n_rows"], r["n_distinct"]) for r in Q.key_violations_of(df, "t", "key").collect()}
    assert got == {"k1": (3, 2), None: (1, 1)}


def test_unmatched_link(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    row = Q.unmatched_link("l", child, "k", parent, "k").first().asDict()
    assert row == {"link": "l", "child_rows": 5, "null_keys": 1, "unmatched_rows": 1, "unmatched_keys": 1}


def test_key_violations_on_a_composite_key(spark, sf001):
    # The shared line table repeats (order, line number) pairs, which makes a real composite-key case.
    lines = spark.read.parquet(f"{sf001}/lineitem.parquet")
    got = Q.key_violations_of(lines, "lineitem", ["l_orderkey", "l_linenumber"])
    exact = lines.groupBy("l_orderkey", "l_linenumber").count().where("count > 1").count()
    assert got.count() == exact
    assert got.where("key_value LIKE '%|%'").count() == exact


def test_translate_labels_keeps_unmapped(spark):
    from marketrecon.operators.lookup import translate_labels

    df = spark.createDataFrame([("a",), ("B",), (None,)], "c string")
    lookup = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, v string")
    got = sorted((r["c"] or "") for r in translate_labels(df, "c", lookup, "k", "v").collect())
    assert got == ["", "B", "x"]
