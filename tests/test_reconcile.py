"""Reconciliation on a hand-worked case, and invariants on the shared tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketrecon.operators import summaries
from marketrecon.operators.reconcile import reconcile, reconciliation_stats
from marketrecon.plans import reconciliation


def test_pct_kept_rounds_half_even_and_handles_no_orders(spark):
    from marketrecon.operators.reconcile import pct_kept

    row = spark.range(1).select(
        pct_kept(F.lit(1), F.lit(16)).alias("a"),
        pct_kept(F.lit(0), F.lit(0)).alias("b"),
        pct_kept(F.lit(2), F.lit(3)).alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (Decimal("6.2"), Decimal("0.0"), Decimal("66.7"))


def test_drop_identity_and_repartition_invariance(spark, sf001):
    rec = reconciliation.reconcile_orders(spark, sf001)
    shuffled = spark.createDataFrame(rec.rdd.repartition(7), rec.schema)
    assert rec.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(rec).count() == 0
    s = reconciliation.reconciliation_stats(spark, sf001).first()
    from marketrecon.plans.common import reconciliation as rec_of

    ann = rec_of(spark, sf001).annotated
    both = ann.where(F.col("total_price").isNull() & F.col("total_paid").isNull()).count()
    kept_orders = ann.where(F.col("total_price").isNotNull() & F.col("total_paid").isNotNull()).count()
    assert kept_orders == s["orders_in"] - s["orders_dropped_no_items"] - s["orders_dropped_no_payment"] + both


def test_monthly_revenue_equals_dated_revenue(spark, sf001):
    rec = reconciliation.reconcile_orders(spark, sf001)
    monthly = summaries.monthly_volume(rec).agg(F.sum("revenue")).first()[0]
    dated = rec.where(F.col("order_purchase_timestamp").isNotNull()).agg(F.sum("total_paid")).first()[0]
    assert monthly == dated
