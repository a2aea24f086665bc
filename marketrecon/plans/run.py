"""The batch job: validate, load, reconcile and publish, from an input to an output folder.

Each run writes a new version folder ``v=<number>`` under the output folder and commits it
last. A run that fails midway leaves the earlier versions complete, and readers, who ask
:func:`published` for the newest committed version, never see its tables. A version holds

* ``cleaned/<export>``       -- each export after its loader (orders with every status), and in
  ``_copies`` how often each row was exported
* ``annotated``              -- loaded orders with their item and payment rollups
* ``reconciled``             -- the reconciled table
* ``quality_report``         -- volumes, outcome and duplicates as (section, metric, value)
* ``rejected_rows``          -- rows that cleaning or reconciliation dropped, with reasons
* ``cleaning_audit``         -- missing values per column before and after cleaning
* ``monthly_volume``         -- orders and revenue per month, gaps filled
* ``state_category_revenue`` -- the state-by-category grid in long form
* ``replaced/<export>``      -- with ``latest_only``: order snapshots and customer versions
  that a newer one replaced

Every stage reads what the previous stage wrote, so each expensive step (deduplication,
rollups, joins) runs once, lineage stays short, and a lost executor costs only the
stage it was running. The statistics are counts over written tables, never values
accumulated while tasks run, so retried tasks cannot count twice.
"""

from __future__ import annotations

import argparse
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.operators.quality import COPIES, counted_exports, loaded_rows
from marketrecon.operators.reconcile import annotate_orders, finish_reconciliation, pct_kept_value
from marketrecon.operators.summaries import monthly_volume, state_category_revenue
from marketrecon.operators.versions import customer_versions, replaced_rows, resolve_duplicates
from marketrecon.plans.common import already_loaded
from marketrecon.plans.quality import audit, rejections
from marketrecon.errors import PipelineError, SourceReadError
from marketrecon.session import build_session, work_dir
from marketrecon.sources.exports import (
    CUSTOMER_EXPORT,
    EXPORTS,
    ITEM_EXPORT,
    ORDER_EXPORT,
    PAYMENT_EXPORT,
    PRODUCT_EXPORT,
    conform_export,
    csv_export_path,
    read_export,
)
from marketrecon.sources.csv import read_csv_export
from marketrecon.sources.schema import validate_sources
from marketrecon.sources.sinks import read_back, write_table
from marketrecon.sources.storage import commit_version, latest_version, new_version, version_dir

log = logging.getLogger("marketrecon")

@dataclass(frozen=True)
class RunResult:
    output_dir: str
    reconciled_rows: int
    stats: dict[str, float]


def _quality_rows(stats: dict[str, float], duplicates: dict[str, int]) -> list[tuple[str, str, float]]:
    rows = [("volumes", m, float(stats[m])) for m in ("orders_in", "order_items_in", "payments_in")]
    rows += [
        ("outcome", m, float(stats[m]))
        for m in ("orders_after_join", "orders_dropped_no_items", "orders_dropped_no_payment", "pct_kept")
    ]
    rows += [("duplicates", spec.name, float(duplicates[spec.name])) for spec in EXPORTS]
    return rows


def _write_observed(df: DataFrame, path: str, name: str, **metrics: Column) -> dict:
    """Write ``df`` and return metrics computed in the same pass.

    The observation sits directly above the write, in the job's final stage, where Spark
    applies each task's contribution once even if tasks are retried.
    """
    obs = Observation(name)
    write_table(df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), path)
    return obs.get


def read_inputs(spark: SparkSession, input_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five exports of an input folder, validated before any row is read.

    ``fmt`` is ``parquet`` (``<export>.parquet``) or ``csv`` (``<export>.csv``, a file or
    a folder of headered files read as text by column name).
    """
    if fmt == "parquet":
        raws = {spec.name: read_export(spark, input_dir, spec) for spec in EXPORTS}
    elif fmt == "csv":
        raws = {
            spec.name: read_csv_export(spark, csv_export_path(input_dir, spec.name), name=spec.name) for spec in EXPORTS
        }
    else:
        raise ValueError(f"unsupported input format: {fmt}")
    validate_sources(raws)
    return {spec.name: conform_export(raws[spec.name], spec) for spec in EXPORTS}


def published(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest complete run in an output folder."""
    version = latest_version(spark, output_dir)
    if version is None:
        raise SourceReadError(output_dir, "no complete run in this folder")
    return version_dir(output_dir, version)


def run_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "parquet", latest_only: bool = False
) -> RunResult:
    """Run the whole job. Fails before writing anything if an export or column is missing.

    With ``latest_only`` the reconciled table holds each order once, from its newest snapshot
    and its customer's newest version, so reports count its revenue once.
    """
    raws = read_inputs(spark, input_dir, fmt)
    version = new_version(spark, output_dir)
    out = version_dir(output_dir, version)

    kept: dict[str, int] = {}
    duplicates: dict[str, int] = {}
    counted: dict[str, DataFrame] = {}
    rows = F.count(F.lit(1))
    for name, df in counted_exports(raws, EXPORTS).items():
        path = f"{out}/cleaned/{name}"
        seen = _write_observed(df, path, name, rows=rows, rows_read=F.coalesce(F.sum(COPIES), F.lit(0)))
        kept[name], duplicates[name] = int(seen["rows"]), int(seen["rows_read"]) - int(seen["rows"])
        counted[name] = read_back(spark, path)

    cleaned = loaded_rows(counted)
    orders = cleaned[ORDER_EXPORT.name]
    items, payments = cleaned[ITEM_EXPORT.name], cleaned[PAYMENT_EXPORT.name]
    outcome = _write_observed(
        annotate_orders(orders, items, payments),
        f"{out}/annotated",
        "annotated",
        orders_in=rows,
        orders_dropped_no_items=F.count_if(F.col("total_price").isNull()),
        orders_dropped_no_payment=F.count_if(F.col("total_paid").isNull()),
    )
    annotated = read_back(spark, f"{out}/annotated")

    chosen, customers = annotated, cleaned[CUSTOMER_EXPORT.name]
    if latest_only:
        chosen, customers = resolve_duplicates(annotated), customer_versions(customers)
        write_table(replaced_rows(orders, resolve_duplicates, "order_id"), f"{out}/replaced/{ORDER_EXPORT.name}")
        write_table(
            replaced_rows(cleaned[CUSTOMER_EXPORT.name], customer_versions, "customer_id"),
            f"{out}/replaced/{CUSTOMER_EXPORT.name}",
        )
    reconciled_path = f"{out}/reconciled"
    after = _write_observed(
        finish_reconciliation(chosen, items, customers, cleaned[PRODUCT_EXPORT.name]),
        reconciled_path,
        "reconciled",
        rows=rows,
    )
    reconciled = read_back(spark, reconciled_path)

    stats: dict[str, float] = {
        "orders_in": int(outcome["orders_in"]),
        "order_items_in": kept[ITEM_EXPORT.name],
        "payments_in": kept[PAYMENT_EXPORT.name],
        "orders_after_join": int(after["rows"]),
        "orders_dropped_no_items": int(outcome["orders_dropped_no_items"]),
        "orders_dropped_no_payment": int(outcome["orders_dropped_no_payment"]),
    }
    stats["pct_kept"] = float(pct_kept_value(stats["orders_after_join"], stats["orders_in"]))

    schema = T.StructType(
        [
            T.StructField("section", T.StringType(), False),
            T.StructField("metric", T.StringType(), False),
            T.StructField("value", T.DoubleType(), False),
        ]
    )
    write_table(spark.createDataFrame(_quality_rows(stats, duplicates), schema), f"{out}/quality_report")
    write_table(rejections(counted, already_loaded(spark, cleaned), annotated), f"{out}/rejected_rows")
    write_table(audit(raws, cleaned), f"{out}/cleaning_audit")
    write_table(monthly_volume(reconciled), f"{out}/monthly_volume")
    write_table(state_category_revenue(reconciled), f"{out}/state_category_revenue")
    commit_version(spark, output_dir, version)
    log.info("wrote %d reconciled rows to %s", stats["orders_after_join"], reconciled_path)
    return RunResult(out, int(stats["orders_after_join"]), stats)


def reconcile_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the job and return the reconciled table read back from the output folder.

    Without ``output_dir`` the job writes to a new folder under the session's checkpoint
    location.
    """
    target = output_dir or work_dir(spark, "reconcile-run")
    result = run_reconciliation(spark, input_dir, target)
    return read_back(spark, f"{result.output_dir}/reconciled")


def reconcile_latest(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the job with each order once and return the reconciled table."""
    target = output_dir or work_dir(spark, "reconcile-latest")
    result = run_reconciliation(spark, input_dir, target, latest_only=True)
    return read_back(spark, f"{result.output_dir}/reconciled")


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m marketrecon.plans.run --input DIR --output DIR [--format csv] [--latest-only]``."""
    parser = argparse.ArgumentParser(description="Reconcile a folder of exports into an output folder.")
    parser.add_argument("--input", required=True, help="folder holding the five exports")
    parser.add_argument("--output", required=True, help="folder for the reconciled and report tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="export file format")
    parser.add_argument("--latest-only", action="store_true", help="reconcile each order once, from its newest snapshot")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    try:
        result = run_reconciliation(spark, args.input, args.output, fmt=args.format, latest_only=args.latest_only)
    except PipelineError as exc:
        log.error("%s", exc)
        return 1
    log.info("statistics: %s", result.stats)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
