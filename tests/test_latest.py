"""Queries over each order once, dated customer versions, payments per line and value formats."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal as D
from fractions import Fraction

import pytest

from marketrecon.operators.payments import LINE_ORDER
from marketrecon.operators.reconcile import RECONCILED_COLUMNS, reconcile_latest
from marketrecon.operators.versions import CUSTOMER_TIE_COLUMNS
from marketrecon.plans import history, reports
from marketrecon.plans.common import load_all
from marketrecon.sources.exports import EXPORTS

CITY = ("customer_city", "customer_state")


def _low(row, columns):
    return tuple((row[c] is not None, row[c]) if row[c] is not None else (False,) for c in columns)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def loaded(spark, folder):
    s = load_all(spark, folder)
    frames = {"orders": s.orders, "items": s.items, "payments": s.payments, "customers": s.customers, "products": s.products}
    return {name: df.cache() for name, df in frames.items()}


@pytest.fixture(scope="module")
def latest(loaded):
    return {r["order_id"]: r for r in reconcile_latest(*loaded.values()).collect()}


def _versions(customers):
    """Per account its dated versions, built row by row."""
    accounts = defaultdict(dict)
    for r in sorted(customers, key=lambda r: _low(r, CUSTOMER_TIE_COLUMNS)):
        if r["customer_id"] is not None:
            accounts[r["customer_id"]][r["exported_at"]] = tuple(r[c] for c in CUSTOMER_TIE_COLUMNS[1:])
    out = {}
    for account, exports in accounts.items():
        rows = []
        for at, values in exports.items():
            if not rows or rows[-1][0] != values:
                rows.append((values, at))
        out[account] = rows
    return out


def test_customer_history_and_address_at_purchase(spark, folder, loaded, latest):
    versions = _versions(loaded["customers"].collect())
    expected = {
        (account, *values, at, rows[i + 1][1] if i + 1 < len(rows) else None, i + 1 == len(rows))
        for account, rows in versions.items()
        for i, (values, at) in enumerate(rows)
    }
    got = history.customer_history(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected

    addresses = history.address_at_purchase(spark, folder).collect()
    assert sorted(r["order_id"] for r in addresses) == sorted(latest)
    for r in addresses:
        order, rows = latest[r["order_id"]], versions.get(r["customer_id"])
        bought = order["order_purchase_timestamp"]
        assert tuple(r)[:4] == (r["order_id"], order["customer_id"], bought, order["total_paid"])
        want = (None,) * 4
        if rows and bought:
            then = ([v for v, at in rows if at <= bought] or [rows[0][0]])[-1]
            want = (*then[1:], then[2:] != rows[-1][0][2:])
        assert tuple(r)[4:] == want


def test_changes_turn_the_earlier_table_into_the_later_one(spark, folder, loaded, latest):
    cutoff = "2023-07-01 00:00:00"
    early = [df.where(f"exported_at < timestamp_ntz'{cutoff}'") for df in loaded.values()]
    before = {r["order_id"]: r for r in reconcile_latest(*early).collect()}
    changes = {r["order_id"]: r for r in history.reconciled_changes(spark, folder, cutoff).collect()}
    assert changes.keys() == {k for k, r in latest.items() if before.get(k) != r}
    for key, r in changes.items():
        old, new = before.get(key), latest[key]
        assert all(r[c] == new[c] for c in RECONCILED_COLUMNS)
        assert r["change"] == ("changed" if old else "new")
        assert r["changed_columns"] == [c for c in RECONCILED_COLUMNS if old and old[c] != new[c]]


def test_restatement_equals_a_reconciliation_per_export_month(spark, folder, loaded):
    rows = {name: loaded[name].collect() for name in ("orders", "items", "payments")}
    raws = [spark.read.parquet(f"{folder}/{s.name}.parquet").select("exported_at") for s in EXPORTS[:3]]
    months = sorted({(t.year, t.month) for raw in raws for (t,) in raw.collect() if t})
    expected = {}
    for month in months:
        known = {n: [r for r in rs if r["exported_at"] and (r["exported_at"].year, r["exported_at"].month) <= month] for n, rs in rows.items()}
        newest = {}
        columns = ["exported_at", "order_status", "order_purchase_timestamp"]
        for r in sorted(known["orders"], key=lambda r: _low(r, columns)):
            newest[r["order_id"]] = r["order_purchase_timestamp"]
        paid = defaultdict(D)
        for r in known["payments"]:
            paid[r["order_id"]] += r["payment_value"]
        for key in {r["order_id"] for r in known["items"]} & newest.keys() & paid.keys() - {None}:
            if newest[key]:
                n, revenue = expected.get((newest[key].date().replace(day=1), dt.date(*month, 1)), (0, D(0)))
                expected[newest[key].date().replace(day=1), dt.date(*month, 1)] = (n + 1, revenue + paid[key])
    got = history.revenue_restatement(spark, folder).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): (r[2], r[3]) for r in got} == expected


def test_cohorts(spark, folder, latest):
    months = defaultdict(lambda: defaultdict(list))
    for r in latest.values():
        if r["customer_unique_id"] is not None and r["order_purchase_timestamp"] is not None:
            t = r["order_purchase_timestamp"]
            months[r["customer_unique_id"]][t.year * 12 + t.month - 1].append(r["total_paid"])
    expected = defaultdict(lambda: [0, 0, D(0)])
    for bought in months.values():
        for month, amounts in bought.items():
            cell = expected[min(bought), month - min(bought)]
            cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] + len(amounts), cell[2] + sum(amounts)
    got = {(r[0].year * 12 + r[0].month - 1, r[1]): tuple(r)[2:] for r in reports.buyer_cohorts(spark, folder).collect()}
    assert got == {(c, m): (*cell, cell[0] / expected[c, 0][0]) for (c, m), cell in expected.items()}


def test_line_payments_are_exact(spark, folder, loaded, latest):
    lines = defaultdict(list)
    for r in loaded["items"].collect():
        if r["order_id"] in latest:
            lines[r["order_id"]].append(r)
    expected = Counter()
    for key, rows in lines.items():
        cents, total = int(latest[key]["total_paid"] * 100), sum(r["price"] for r in rows)
        parts = [Fraction(cents) * (Fraction(r["price"]) / Fraction(total) if total else Fraction(1, len(rows))) for r in rows]
        whole = [int(p) for p in parts]
        turn = sorted(range(len(rows)), key=lambda i: (whole[i] - parts[i], _low(rows[i], LINE_ORDER)))
        for i in turn[: cents - sum(whole)]:
            whole[i] += 1
        expected.update((*r, D(w) / 100) for r, w in zip(rows, whole))
    assert Counter(tuple(r) for r in reports.line_payments(spark, folder).collect()) == expected


def test_payment_gap(spark, folder, loaded, latest):
    most = defaultdict(list)
    for r in loaded["payments"].collect():
        most[r["order_id"]].append(r["payment_installments"])
    expected = defaultdict(lambda: [0, 0, D(0)])
    for key, r in latest.items():
        cell = expected[r["payment_type"], max((i for i in most[key] if i is not None), default=None)]
        gap = r["total_price"] + r["total_freight"] - r["total_paid"]
        cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] + (gap > 0), cell[2] + max(gap, D(0))
    got = {(r[0], r[1]): tuple(r)[2:] for r in reports.payment_gap_by_installments(spark, folder).collect()}
    assert got == {k: (n, short, short / n, gap) for k, (n, short, gap) in expected.items()}
