"""Loader rules, each checked on rows built to exercise it."""

from __future__ import annotations

import datetime as dt

T1 = dt.datetime(2024, 2, 1)


def test_conform_source_renames_and_parses_day_first(spark):
    from marketrecon.operators.cleaning import conform_source

    # Made-up export with its own column names and mixed date formats.
    df = spark.createDataFrame(
        [("o1", "31/01/2024 10:30"), ("o2", "2024-02-01 00:00:00"), ("o3", "31/02/2024 10:00")],
        "id string, bought string",
    )
    out = conform_source(df, {"id": "order_id", "bought": "order_purchase_timestamp"}, ["order_purchase_timestamp"])
    got = {r["order_id"]: r["order_purchase_timestamp"] for r in out.collect()}
    assert got == {"o1": dt.datetime(2024, 1, 31, 10, 30), "o2": dt.datetime(2024, 2, 1), "o3": None}
