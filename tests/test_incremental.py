"""Batch-maintained tables: order upserts and incremental reconciliation."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketrecon.plans import history, reconciliation
from marketrecon.plans.upsert import current_orders, merge_order_batch
from marketrecon.sources.exports import ORDER_EXPORT, read_export


def _split(df, n):
    b = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(b == i) for i in range(n)]


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_any_order_with_replays_equals_resolution(spark, sf001, tmp_path):
    parts = _split(read_export(spark, sf001, ORDER_EXPORT), 3)
    root = str(tmp_path / "orders")
    for i in [1, 2, 1, 0, 2]:
        merge_order_batch(spark, root, parts[i])
    assert _same(current_orders(spark, root), history.resolve_duplicates(spark, sf001))
