"""First-seen ties, snapshots merged by column, near names and date formats, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketrecon.functions.dates import DAY_FIRST_FORMAT, MONTH_FIRST_FORMAT, parse_formats
from marketrecon.operators.cleaning import conform_source
from marketrecon.operators.lookup import MAX_EDITS, nearest_names
from marketrecon.operators.rollups import first_seen_mode, payment_rollup
from marketrecon.operators.versions import merge_snapshots, resolve_duplicates
from marketrecon.plans import history, reconciliation


def test_first_seen_value_wins_a_tie(spark):
    rows = [
        ("a", "x", 3), ("a", "b", 2), ("a", "b", 9), ("a", "x", None),
        ("b", "z", 1), ("b", "y", 1), ("b", None, 0), ("b", None, 0),
        ("c", None, 1), ("d", "p", None), ("d", "q", 7), ("e", "m", 5), ("e", "n", 1), ("e", "m", 6),
    ]
    table = spark.createDataFrame(rows, "k string, v string, at bigint")
    got = {r.k: r.v for r in first_seen_mode(table, "k", "v", "at").collect()}
    assert got == {"a": "b", "b": "y", "c": None, "d": "q", "e": "m"}


def test_first_seen_labels_cover_reconciled_orders(spark, sf001):
    labels = reconciliation.first_seen_labels(spark, sf001)
    old = reconciliation.reconcile_orders(spark, sf001).select("order_id", "payment_type", "dominant_category").distinct()
    assert labels.columns == old.columns and labels.count() == old.count()
    both = labels.join(old.toDF("order_id", "p", "c"), "order_id")
    assert both.where(F.col("payment_type").eqNullSafe(F.col("p"))).count() > 0.8 * both.count() == 0.8 * old.count()
    paid = spark.createDataFrame([("o", "v", 1, 2), ("o", "b", 2, 3)], "order_id string, payment_type string, n int, payment_value int")
    assert tuple(payment_rollup(paid, "n").first()) == ("o", 5, "v")


def test_older_snapshots_fill_what_the_newest_lacks(spark, sf001):
    day = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    orders = history.load_orders(spark, sf001).schema
    names = orders.fieldNames()

    def row(at, **values):
        return tuple({"order_id": "o", "exported_at": at, **values}.get(c) for c in names)

    rows = [
        row(day[3], order_status="shipped"),
        row(day[2], customer_id="c2", order_status="invoiced"),
        row(day[1], customer_id="c1", order_approved_at=""),
    ]
    found = merge_snapshots(spark.createDataFrame(rows, orders)).first()
    assert (found.order_status, found.customer_id, found.order_approved_at) == ("shipped", "c2", "")
    assert (found.exported_at, found.filled_columns, found.filled_from) == (
        day[3], ["customer_id", "order_approved_at"], [day[2], day[1]],
    )
    merged, resolved = history.merge_order_snapshots(spark, sf001), history.resolve_duplicates(spark, sf001)
    plain = merged.where("size(filled_columns) = 0").select(*names)
    assert merged.count() == resolved.count() and plain.exceptAll(resolved).isEmpty()
    assert isinstance(resolve_duplicates(resolved).schema, type(orders))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_a_comparison_with_all(spark):
    rng = random.Random(2)
    known = ["".join(rng.choice("abcd") for _ in range(rng.randrange(1, 8))) for _ in range(25)] + ["Abba", "ABBA", "a"]
    asked = known[:6] + ["", "aBBa", "x" * 300] + ["".join(rng.choice("abcd") for _ in range(rng.randrange(9))) for _ in range(150)]
    got = {
        r.name: (r.matched_name, r.edits)
        for r in nearest_names(
            spark.createDataFrame([(a,) for a in asked] + [(None,)], "name string"),
            spark.createDataFrame([(k,) for k in known], "name string"),
            "name",
        ).collect()
    }
    expected = {}
    for name in asked:
        near = sorted((_edits(name.lower(), k.lower()), k) for k in set(known))
        if name in known:
            expected[name] = (name, 0)
        elif near[0][0] <= MAX_EDITS and near[1][0] > near[0][0]:
            expected[name] = near[0][::-1]
    assert got == expected


@pytest.mark.parametrize("sure, expected", [("25/12/2023 08:00", 3), ("12/25/2023 08:00", 4)])
def test_dates_are_read_as_most_of_the_column_allows(spark, sure, expected):
    rows = [("03/04/2022 10:30",), (sure,), ("2022-01-05",), ("31/31/2022 10:30",), (None,)]
    table = spark.createDataFrame(rows, "bought string")
    out = conform_source(table, {"bought": "at"}, ["at"], ambiguous=(DAY_FIRST_FORMAT, MONTH_FIRST_FORMAT))
    got = [r["at"] for r in out.collect()]
    assert got[0] == (dt.datetime(2022, 4, 3, 10, 30) if expected == 3 else dt.datetime(2022, 3, 4, 10, 30))
    assert got[1] == dt.datetime(2023, 12, 25, 8) and got[2] == dt.datetime(2022, 1, 5) and got[3] is got[4] is None


def test_any_list_of_formats(spark):
    table = spark.createDataFrame([("2022.31.12",), ("0730 on 01-02-2020",), ("2022-12-31",)], "t string")
    got = [r[0] for r in table.select(parse_formats("t", ["yyyy.dd.MM", "HHmm on dd-MM-yyyy"])).collect()]
    assert got == [dt.datetime(2022, 12, 31), dt.datetime(2020, 2, 1, 7, 30), None]
