"""The batch job: outputs equal the queries, reruns are stable, bad input writes nothing."""

from __future__ import annotations

import os

import pytest

from marketrecon.errors import MultipleSchemaErrors, SchemaMismatchError, SourceReadError
from marketrecon.plans import history, loading, reconciliation, run
from marketrecon.plans.run import published, run_reconciliation
from marketrecon.sources.exports import EXPORTS


def _same(a, b):
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failure_midway_leaves_the_earlier_output(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    first = run_reconciliation(spark, sf001, out)
    before = reconciliation.reconcile_orders(spark, sf001)

    def fail(_):
        raise RuntimeError("made to fail by the test")

    with monkeypatch.context() as patched:
        patched.setattr(run, "monthly_volume", fail)
        with pytest.raises(RuntimeError):
            run_reconciliation(spark, sf001, out)
    assert published(spark, out) == first.output_dir
    assert _same(spark.read.parquet(f"{first.output_dir}/reconciled"), before)
    assert run_reconciliation(spark, sf001, out).output_dir.endswith("v=00000003")


def test_latest_only_counts_each_order_once(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    latest = run.reconcile_latest(spark, odd, out)
    every = reconciliation.reconcile_orders(spark, odd)
    assert latest.count() == latest.select("order_id").distinct().count() == every.select("order_id").distinct().count()
    assert latest.exceptAll(every).isEmpty()
    orders, customers = loading.load_orders(spark, odd), loading.load_customers(spark, odd)
    for name, rows, newest, key in (
        ("order_export", orders, history.resolve_duplicates(spark, odd), "order_id"),
        ("customer_export", customers, history.customer_versions(spark, odd), "customer_id"),
    ):
        replaced = spark.read.parquet(f"{published(spark, out)}/replaced/{name}")
        assert _same(replaced.union(newest), rows.where(f"{key} is not null"))


def _link_inputs(spark, sf001, folder, skip=()):
    os.makedirs(folder, exist_ok=True)
    for spec in EXPORTS:
        if spec.name not in skip:
            os.symlink(f"{sf001}/{spec.name}.parquet", f"{folder}/{spec.name}.parquet")
    return folder


def test_missing_export_fails_before_writing(spark, sf001, tmp_path):
    src = _link_inputs(spark, sf001, str(tmp_path / "in"), skip=("payment_export",))
    out = tmp_path / "out"
    with pytest.raises(SourceReadError, match="payment_export"):
        run_reconciliation(spark, src, str(out))
    assert not out.exists()


def test_missing_columns_fail_before_writing(spark, sf001, tmp_path):
    src = _link_inputs(spark, sf001, str(tmp_path / "in"), skip=("item_export",))
    spark.read.parquet(f"{sf001}/item_export.parquet").drop("price").write.parquet(f"{src}/item_export.parquet")
    out = tmp_path / "out"
    with pytest.raises(SchemaMismatchError, match="item_export.*price"):
        run_reconciliation(spark, src, str(out))
    assert not out.exists()
    assert not isinstance(SchemaMismatchError("s", ["c"]), MultipleSchemaErrors)


# A hand-worked case written as CSV exports (made-up values). The files lack the optional
# export columns, which the job adds as nulls.
HAND_CSV = {
    "order_export": (
        "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date\n"
        "o1,c1,delivered,2024-01-10 08:00:00,2024-01-15 08:00:00\n"
        "o1,c1,delivered,2024-01-10 08:00:00,2024-01-15 08:00:00\n"
        'o2,c2," shipped ",2024-03-05 09:00:00,\n'
        "o3,c9,canceled,2024-03-20 10:00:00,\n"
        "o4,c1,invoiced,not-a-date,\n"
        "o5,c1,Delivered,2024-01-11 00:00:00,\n"
        "o6,c2,processing,2024-02-01 00:00:00,\n"
        "o7,c2,delivered,2024-02-02 00:00:00,\n"
        "o8,c1,delivered,2024-02-03 00:00:00,\n"
    ),
    "item_export": (
        "order_id,product_id,price,freight_value\n"
        "o1,p1,10.00,2.00\no1,p1,10.0,2.00\no1,p2,20.00,-5.00\no2,p3,,3.00\no2,,5.00,\n"
        "o3,p9,-7.00,1.00\no4,p1,40.00,4.00\no5,p1,1.00,1.00\no7,p2,9.00,1.00\n"
    ),
    "payment_export": (
        "order_id,payment_type,payment_value\n"
        'o1,voucher,10.00\no1,"  voucher  ",10.00\no1,boleto,7.00\no2,voucher,8.00\no2,boleto,-1.00\n'
        "o3,boleto,1.00\no4,credit_card,44.00\no6,boleto,6.00\no99,boleto,3.00\n"
    ),
    "customer_export": 'customer_id,customer_city,customer_state\nc1," Belo Horizonte",mg\nc2,,NA\n',
    "product_export": "product_id,product_category_name\np1,toys\np2,beauty\np3,\n",
}


def test_hand_worked_case_from_csv_to_parquet(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D

    src = tmp_path / "in"
    src.mkdir()
    for name, text in HAND_CSV.items():
        (src / f"{name}.csv").write_text(text, encoding="utf-8")
    out = str(tmp_path / "out")
    result = run_reconciliation(spark, str(src), out, fmt="csv")
    rows = {
        r["order_id"]: (r["total_price"], r["total_freight"], r["n_items"], r["total_paid"], r["payment_type"],
                        r["customer_city"], r["customer_state"], r["dominant_category"])
        for r in spark.read.parquet(f"{result.output_dir}/reconciled").collect()
    }
    assert rows == {
        "o1": (D("30.00"), D("-3.00"), 2, D("27.00"), "voucher", "belo horizonte", "MG", "beauty"),
        "o2": (D("5.00"), D("3.00"), 1, D("8.00"), "boleto", "unknown", "UNKNOWN", "uncategorized"),
        "o3": (D("0.00"), D("1.00"), 1, D("1.00"), "boleto", None, None, "unknown"),
        "o4": (D("40.00"), D("4.00"), 1, D("44.00"), "credit_card", "belo horizonte", "MG", "toys"),
    }
    assert result.stats == {
        "orders_in": 7, "order_items_in": 8, "payments_in": 9, "orders_after_join": 4,
        "orders_dropped_no_items": 2, "orders_dropped_no_payment": 2, "pct_kept": 57.1,
    }
    monthly = sorted(tuple(r) for r in spark.read.parquet(f"{result.output_dir}/monthly_volume").collect())
    assert monthly == [
        (dt.date(2024, 1, 1), 1, D("27.00")),
        (dt.date(2024, 2, 1), 0, D("0.00")),
        (dt.date(2024, 3, 1), 2, D("9.00")),
    ]
    grid = sorted(tuple(r) for r in spark.read.parquet(f"{result.output_dir}/state_category_revenue").collect())
    assert grid == [
        ("MG", "beauty", D("27.00")), ("MG", "toys", D("44.00")), ("MG", "uncategorized", D("0.00")),
        ("UNKNOWN", "beauty", D("0.00")), ("UNKNOWN", "toys", D("0.00")), ("UNKNOWN", "uncategorized", D("8.00")),
    ]
    dups = {r["metric"]: r["value"] for r in spark.read.parquet(f"{result.output_dir}/quality_report").collect() if r["section"] == "duplicates"}
    assert dups == {"order_export": 1.0, "item_export": 1.0, "payment_export": 0.0, "customer_export": 0.0, "product_export": 0.0}


def test_csv_input_missing_required_column_fails(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    for name, text in HAND_CSV.items():
        if name == "payment_export":
            text = "order_id,payment_value\no1,1.00\n"
        (src / f"{name}.csv").write_text(text, encoding="utf-8")
    with pytest.raises(SchemaMismatchError, match="payment_export.*payment_type"):
        run_reconciliation(spark, str(src), str(tmp_path / "out"), fmt="csv")
    assert not (tmp_path / "out").exists()


def test_command_line_exit_codes(spark, sf001, tmp_path):
    from marketrecon.plans.run import main

    out = tmp_path / "out"
    assert main(["--input", sf001, "--output", str(out)]) == 0
    assert (out / "v=00000001" / "reconciled").exists() and (out / "v=00000001" / "_COMMITTED").exists()
    assert main(["--input", str(tmp_path / "empty"), "--output", str(tmp_path / "out2")]) == 1
    assert not (tmp_path / "out2").exists()
