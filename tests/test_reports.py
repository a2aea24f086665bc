"""Report edge cases: empty input, case-variant categories, ties and gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketrecon.plans.common import reconciled
from marketrecon.operators import summaries as S
from marketrecon.operators.reconcile import RECONCILED_COLUMNS


def _rec(spark, rows):
    schema = (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,"
        " order_approved_at string, order_delivered_carrier_date string,"
        " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date string,"
        " exported_at timestamp_ntz, total_price decimal(28,2), total_freight decimal(28,2), n_items bigint,"
        " total_paid decimal(28,2), payment_type string, customer_unique_id string,"
        " customer_zip_code_prefix string, customer_city string, customer_state string, dominant_category string"
    )
    data = [tuple(r.get(c) for c in RECONCILED_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema)


def test_empty_input_gives_no_series_rows(spark):
    rec = _rec(spark, [])
    assert S.monthly_volume(rec).count() == 0
    assert S.daily_volume(rec).count() == 0
    assert S.state_category_revenue(rec).count() == 0


def test_grid_keeps_case_variants_apart(spark):
    ts = dt.datetime(2024, 1, 1)
    rec = _rec(
        spark,
        [
            {"order_id": "a", "customer_state": "SP", "dominant_category": "Lar_Kids", "total_paid": Decimal("1.00"), "order_purchase_timestamp": ts},
            {"order_id": "b", "customer_state": "SP", "dominant_category": "lar_kids", "total_paid": Decimal("2.00"), "order_purchase_timestamp": ts},
            {"order_id": "c", "customer_state": "RJ", "dominant_category": "lar_kids", "total_paid": Decimal("4.00")},
            {"order_id": "d", "customer_state": None, "dominant_category": "x", "total_paid": Decimal("8.00")},
        ],
    )
    grid = [tuple(r) for r in S.state_category_revenue(rec).collect()]
    assert grid == [
        ("RJ", "Lar_Kids", Decimal("0.00")),
        ("RJ", "lar_kids", Decimal("4.00")),
        ("SP", "Lar_Kids", Decimal("1.00")),
        ("SP", "lar_kids", Decimal("2.00")),
    ]
    wide = S.state_category_pivot(rec)
    assert wide.columns == ["customer_state", "Lar_Kids", "lar_kids_2"]
    top = [tuple(r) for r in S.top_categories_by_state(S.state_category_revenue(rec)).collect()]
    assert sorted(top) == [("RJ", 1, "lar_kids", Decimal("4.00")), ("SP", 1, "lar_kids", Decimal("2.00")), ("SP", 2, "Lar_Kids", Decimal("1.00"))]


def test_growth_first_month_and_zero_month(spark):
    rec = _rec(
        spark,
        [
            {"order_id": "a", "order_purchase_timestamp": dt.datetime(2024, 1, 5), "total_paid": Decimal("10.00")},
            {"order_id": "b", "order_purchase_timestamp": dt.datetime(2024, 3, 5), "total_paid": Decimal("5.00")},
        ],
    )
    rows = [tuple(r) for r in S.month_over_month_growth(S.monthly_volume(rec)).collect()]
    assert rows == [
        (dt.date(2024, 1, 1), Decimal("10.00"), None, None),
        (dt.date(2024, 2, 1), Decimal("0.00"), Decimal("10.00"), -1.0),
        (dt.date(2024, 3, 1), Decimal("5.00"), Decimal("0.00"), None),
    ]


def test_top_n_orders_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", 1)], "k string, v int")
    out = [tuple(r) for r in S.top_n(df, [F.col("v").desc(), F.col("k").asc()], 3).select("rank", "k").collect()]
    assert out == [(1, "c"), (2, "a"), (3, "b")]


def test_share_is_null_when_total_is_zero(spark):
    rec = _rec(spark, [{"order_id": "a", "customer_state": "SP", "total_paid": Decimal("0.00")}])
    assert S.state_revenue_share(rec).first()["share"] is None


def test_melting_the_cross_tab_gives_the_long_grid(spark, sf001):
    from marketrecon.plans import reconciliation

    rec = reconciliation.reconcile_orders(spark, sf001)
    wide = S.state_category_pivot(rec)
    long = S.melt(wide, ["customer_state"], "revenue", "dominant_category")
    grid = S.state_category_revenue(rec)
    assert long.select(*grid.columns).exceptAll(grid).count() == 0
    assert grid.exceptAll(long.select(*grid.columns)).count() == 0


def test_saved_cross_tab_melts_to_the_long_grid(spark, sf01, tmp_path):
    rec = reconciled(spark, sf01)
    S.state_category_pivot(rec).write.parquet(f"{tmp_path}/wide")
    long = S.melt(spark.read.parquet(f"{tmp_path}/wide"), ["customer_state"], "revenue", "dominant_category")
    expected = S.state_category_revenue(rec).select(long.columns)
    assert long.exceptAll(expected).count() == 0 and expected.exceptAll(long).count() == 0
