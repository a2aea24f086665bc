"""Corrected values, links between columns and payments without an order, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from marketrecon.operators.corrections import correction_log
from marketrecon.operators.stray_payments import match_stray_payments, stray_payments
from marketrecon.plans import loading, reconciliation
from marketrecon.sources.exports import CUSTOMER_EXPORT, ITEM_EXPORT, ORDER_EXPORT, read_export


def _table(spark, spec, rows):
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'exported_at' else 'string'}" for c in spec.columns)
    return spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], schema)


def _log(df, spec, column):
    return {(r.before, r.after, r.n_rows) for r in correction_log(df, spec).where(F.col("column_name") == column).collect()}


def test_changed_values_are_logged(spark):
    prices = ["12,50", "12.5", "12.5", "12.50", "-3", None, "NA", " 7.00 "]
    items = _table(spark, ITEM_EXPORT, [{"price": p, "order_item_id": "01", "order_id": " a", "freight_value": "-1.00"} for p in prices])
    assert _log(items, ITEM_EXPORT, "price") == {
        ("12,50", "0.00", 1), ("12.5", "12.50", 2), ("-3", "0.00", 1), (None, "0.00", 1), ("NA", "0.00", 1), (" 7.00 ", "7.00", 1),
    }
    assert _log(items, ITEM_EXPORT, "order_item_id") == {("01", "1", 8)}
    assert _log(items, ITEM_EXPORT, "order_id") == {(" a", "a", 8)}
    assert _log(items, ITEM_EXPORT, "freight_value") == _log(items, ITEM_EXPORT, "seller_id") == set()

    people = _table(spark, CUSTOMER_EXPORT, [{"customer_city": c, "customer_state": "SP"} for c in ("NA", None, "Rio", "rio", "")])
    assert _log(people, CUSTOMER_EXPORT, "customer_city") == {
        ("NA", "unknown", 1), ("", "unknown", 1), (None, "unknown", 1), ("Rio", "rio", 1),
    }

    bought = ["25/12/2023 08:00", "2023-12-25", "2023-12-25 08:00:00", None]
    orders = _table(spark, ORDER_EXPORT, [{"order_purchase_timestamp": b, "order_status": "lost"} for b in bought])
    assert _log(orders, ORDER_EXPORT, "order_purchase_timestamp") == {
        ("25/12/2023 08:00", None, 1), ("2023-12-25", "2023-12-25 00:00:00", 1),
    }
    assert correction_log(items.limit(0), ITEM_EXPORT).isEmpty()


def _fits(payment, order):
    return payment[1] == order[2] and order[1] is not None and order[1] <= payment[2] <= order[1] + dt.timedelta(days=7)


def test_stray_payments_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    start = dt.datetime(2023, 12, 20, 12)

    def moment():
        return start + dt.timedelta(days=rng.randrange(60), seconds=rng.choice([0, 0, 1]))

    orders = [(f"o{i}", rng.choice([moment(), moment(), moment(), None]), Decimal(rng.randrange(12))) for i in range(120)]
    payments = [(None if i % 2 else "gone", Decimal(rng.randrange(12)), moment()) for i in range(110)]
    payments += payments[:3]
    got = match_stray_payments(
        spark.createDataFrame(payments, "order_id string, payment_value decimal(18,2), exported_at timestamp_ntz"),
        spark.createDataFrame(orders, "order_id string, bought timestamp_ntz, amount decimal(29,2)").where("bought is not null"),
    ).collect()
    expected = []
    for p in payments:
        near = [o for o in orders if _fits(p, o)]
        alone = len(near) == 1 and sum(_fits(q, near[0]) for q in payments) == 1
        expected.append((*p, len(near), near[0][0] if alone else None))
    assert sorted(map(str, map(tuple, got))) == sorted(str((p[0], p[1].quantize(Decimal("0.01")), *p[2:])) for p in expected)
    matched = [r.matched_order_id for r in got if r.matched_order_id]
    assert len(matched) == len(set(matched)) > 5


def test_only_payments_without_an_exported_order_are_stray(spark, sf01):
    payments = spark.createDataFrame([("a", 1), (None, 2), (None, 2), ("x", 3)], "order_id string, n int")
    known = spark.createDataFrame([("a",), (None,), ("a",)], "order_id string")
    assert sorted(r.n for r in stray_payments(payments, known).collect()) == [2, 2, 3]
    found = reconciliation.match_stray_payments(spark, sf01)
    exported = {r.order_id.strip() for r in read_export(spark, sf01, ORDER_EXPORT).select("order_id").collect()}
    expected = [r for r in loading.load_payments(spark, sf01).collect() if r.order_id not in exported]
    assert sorted(map(str, found.select(*found.columns[:6]).collect())) == sorted(map(str, expected)) != []
    assert found.where("matched_order_id is not null").count() > 0
