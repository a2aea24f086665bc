"""Approximate queries against exact answers, and reproducible sampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketrecon.operators.sampling import sample_groups
from marketrecon.operators.summaries import month_start
from marketrecon.plans import approximate, reconciliation, reports


def test_distinct_buyers_within_five_percent(spark, sf01):
    rec = reconciliation.reconcile_orders(spark, sf01).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("customer_unique_id").isNotNull()
    )
    exact = {
        r["month"]: (r["d"], r["n"])
        for r in rec.groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r["month"]: (r["distinct_buyers"], r["n_rows"]) for r in approximate.approx_distinct_buyers_monthly(spark, sf01).collect()}
    assert set(got) == set(exact)
    for m, (d, n) in exact.items():
        assert got[m][1] == n
        assert abs(got[m][0] - d) <= 0.05 * d


def test_quantiles_within_one_percent(spark, sf01):
    vals = sorted(
        float(r[0])
        for r in reconciliation.reconcile_orders(spark, sf01)
        .select("order_id", "exported_at", "total_paid")
        .distinct()
        .select("total_paid")
        .collect()
    )
    row = approximate.approx_order_value_quantiles(spark, sf01).first()
    assert row["n_values"] == len(vals)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact = vals[math.ceil(q * len(vals)) - 1]
        assert abs(row[col] - exact) <= 0.01 * abs(exact)


def test_top_products_match_exact_counts(spark, sf01):
    exact = {r["product_id"]: r["n_lines"] for r in reports.product_sales(spark, sf01).collect()}
    got = approximate.approx_top_products(spark, sf01).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert got[0]["n_lines"] == max(exact.values())
    for r in got:
        assert r["n_lines"] == exact[r["product_id"]]


def test_sample_is_reproducible_whole_and_partition_independent(spark, sf01):
    rec = reconciliation.reconcile_orders(spark, sf01)
    a = sample_groups(rec, "order_id", 0.01, 7)
    b = sample_groups(rec.repartition(5), "order_id", 0.01, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    chosen = a.select("order_id").distinct()
    whole = rec.join(chosen, "order_id", "left_semi")
    assert whole.count() == a.count()
    n = rec.select("order_id").distinct().count()
    k = chosen.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sample_groups(rec, "order_id", 0.01, 8).select("order_id").distinct().exceptAll(chosen).count() > 0
