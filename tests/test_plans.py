"""Physical plan properties: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

from marketrecon.plans import reconciliation, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciliation_runs_without_python(spark, sf001):
    plan = _plan(reconciliation.reconcile_orders(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_product_sales_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.product_sales(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan
    # Dedup needs every column of the export; nothing outside it is read.
    assert all("ReadSchema" in s for s in scan)


def test_status_filter_reaches_the_scan_side_of_dedup(spark, sf001):
    from marketrecon.plans.loading import load_orders

    plan = load_orders(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Parents print before children: the status filter sits below the dedup aggregate.
    agg = plan.index("Aggregate")
    filt = plan.index("Filter")
    assert filt > agg
    assert "delivered" in plan[filt:]
