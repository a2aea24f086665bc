"""Latest versions, status history, interpolation and identity components."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketrecon.operators.components import bipartite_components
from marketrecon.operators.interpolate import interpolate_linear
from marketrecon.operators.versions import latest_per_key, order_status_history
from marketrecon.plans import history

T = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_latest_per_key_ties_go_to_larger_later_columns(spark):
    df = spark.createDataFrame(
        [("k", T[1], "a", None), ("k", T[1], "a", "z"), ("k", T[0], "z", "z"), ("j", T[0], None, None)],
        "key string, ts timestamp_ntz, s string, t string",
    )
    got = {r["key"]: tuple(r) for r in latest_per_key(df, "key", ["ts", "s", "t"]).collect()}
    assert got == {"k": ("k", T[1], "a", "z"), "j": ("j", T[0], None, None)}


def test_status_history_orders_by_export_then_status(spark):
    df = spark.createDataFrame(
        [("o", T[2], "shipped"), ("o", T[1], "created"), ("o", T[1], None), ("p", T[0], "x")],
        "order_id string, exported_at timestamp_ntz, order_status string",
    )
    got = {r["order_id"]: r for r in order_status_history(df).collect()}
    assert got["o"]["statuses"] == [None, "created", "shipped"]
    assert (got["o"]["n_snapshots"], got["o"]["final_status"]) == (3, "shipped")
    assert (got["o"]["first_exported_at"], got["o"]["last_exported_at"]) == (T[1], T[2])


def _brute_interpolate(rows):
    out = {}
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r[1], r[2] is not None, r[2] or 0))
        known = [(k, r[2]) for k, r in enumerate(rs) if r[2] is not None]
        for k, r in enumerate(rs):
            if r[2] is not None:
                val = float(r[2])
            else:
                prev = [kv for kv in known if kv[0] < k]
                nxt = [kv for kv in known if kv[0] > k]
                if not prev:
                    val = None
                elif not nxt:
                    val = float(prev[-1][1])
                else:
                    (i, vi), (j, vj) = prev[-1], nxt[0]
                    val = vi + (vj - vi) * (k - i) / (j - i)
            out.setdefault((g, r[1]), []).append(val)
    return {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in out.items()}


@pytest.mark.parametrize("slices", [1, 2, 5, 13])
def test_interpolation_matches_brute_force_across_slices(spark, slices):
    # Made-up groups: a large group with gaps at both ends, an all-null group, a single row.
    rows = [("big", i, (i * 7 if i % 3 == 0 else None)) for i in range(1, 60)]
    rows += [("big", 100, None), ("big", 101, None), ("none", 1, None), ("none", 2, None), ("one", 1, 5)]
    df = spark.createDataFrame(rows, "g string, pos int, w bigint")
    got_rows = interpolate_linear(df, "w", "g", ["pos"], n_slices=slices).collect()
    got: dict = {}
    for r in got_rows:
        got.setdefault((r["g"], r["pos"]), []).append(r["w"])
    exp = _brute_interpolate(rows)
    assert set(got) == set(exp)
    for k in exp:
        g = sorted(got[k], key=lambda x: (x is not None, x))
        assert g == pytest.approx(exp[k]) if exp[k][0] is not None else g == exp[k]


def _union_find(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        find(("a", a))
        if b is not None:
            ra, rb = find(("a", a)), find(("p", b))
            if ra != rb:
                parent[ra] = rb
    comps: dict = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    label = {}
    for members in comps.values():
        accounts = sorted(n[1] for n in members if n[0] == "a")
        for n in members:
            if n[0] == "a":
                label[n[1]] = accounts[0]
    return label


def test_components_match_union_find_on_a_chain(spark):
    # Made-up accounts: a long chain a1-u1-a2-u2-... plus separate and unlinked accounts.
    edges = [(f"a{i:02d}", f"u{i:02d}") for i in range(12)] + [(f"a{i + 1:02d}", f"u{i:02d}") for i in range(11)]
    edges += [("b1", "v1"), ("b2", "v1"), ("c1", None)]
    df = spark.createDataFrame(edges, "a string, u string")
    got = {r["a"]: r["component"] for r in bipartite_components(df, "a", "u").collect()}
    assert got == _union_find(edges)


def test_identity_components_on_shared_tables(spark, sf001):
    out = history.customer_identity_components(spark, sf001)
    from marketrecon.plans.loading import load_customers

    edges = [(r[0], r[1]) for r in load_customers(spark, sf001).select("customer_id", "customer_unique_id").collect()]
    expected = _union_find(edges)
    got = {r["customer_id"]: r for r in out.collect()}
    assert {k: v["component_id"] for k, v in got.items()} == expected
    sizes: dict = {}
    for a, comp in expected.items():
        sizes.setdefault(comp, set()).add(a)
    for a, r in got.items():
        assert r["n_accounts"] == len(sizes[r["component_id"]])


def test_interpolate_weights_keeps_every_row(spark, sf001):
    from marketrecon.plans.loading import load_products

    out = history.interpolate_weights(spark, sf001)
    assert out.count() == load_products(spark, sf001).count()
    assert out.schema["product_weight_g"].dataType.simpleString() == "double"
    known = load_products(spark, sf001).where(F.col("product_weight_g").isNotNull()).count()
    assert out.where(F.col("product_weight_g").isNotNull()).count() >= known


def test_latest_per_key_on_two_key_columns(spark):
    df = spark.createDataFrame(
        [("a", 1, T[0], "x"), ("a", 1, T[1], "y"), ("a", 2, T[0], "z"), (None, 1, T[2], "w")],
        "k1 string, k2 int, ts timestamp_ntz, v string",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k1", "k2"], ["ts"]).collect())
    assert got == [("a", 1, T[1], "y"), ("a", 2, T[0], "z")]
