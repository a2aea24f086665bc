"""Rollups, reconciliation, its statistics and the quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.operators import reconcile as rec_ops
from marketrecon.operators import rollups, stray_payments
from marketrecon.operators.loaders import clean_values
from marketrecon.operators.quality import duplicate_counts, loaded_rows, union_all
from marketrecon.plans.common import already_loaded, counted_exports, load_all, reconciliation
from marketrecon.plans.common import reconciled as _reconciled
from marketrecon.sources.exports import ORDER_EXPORT


def item_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return rollups.item_rollup(load_all(spark, input_dir).items)


def payment_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return rollups.payment_rollup(load_all(spark, input_dir).payments)


def dominant_category(spark: SparkSession, input_dir: str) -> DataFrame:
    s = load_all(spark, input_dir)
    return rollups.dominant_category(s.items, s.products)


def first_seen_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Payment type and category of each reconciled order, with ties going to the value seen first."""
    s = load_all(spark, input_dir)
    paid = rollups.payment_rollup(s.payments, order_col="payment_sequential").drop("total_paid")
    bought = rollups.dominant_category(s.items, s.products, order_col="order_item_id")
    return s.orders.select("order_id").distinct().join(paid, "order_id").join(bought, "order_id")


def reconcile_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders with both lines and payments, with totals, customer and category."""
    return _reconciled(spark, input_dir)


def reconcile_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """:func:`reconcile_orders` over exports that came in deliveries of different columns, all of which stay."""
    return reconciliation(spark, input_dir, deliveries=True).reconciled


def match_stray_payments(spark: SparkSession, input_dir: str, days: int = stray_payments.WINDOW_DAYS) -> DataFrame:
    """Payments that name no exported order, with the unpaid order that each belongs to if there is no doubt."""
    s = load_all(spark, input_dir)
    exported = clean_values(s.raw(ORDER_EXPORT.name), ORDER_EXPORT)
    return stray_payments.find_orders_of_strays(exported, s.orders, s.items, s.payments, days)


def reconciliation_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return rec_ops.reconciliation_stats(reconciliation(spark, input_dir))


def quality_report_from(rec: rec_ops.Reconciliation, duplicates: DataFrame) -> DataFrame:
    """(section, metric, value) rows: volumes, outcome and duplicates removed.

    The statistics row is computed once and unpivoted.
    """
    volumes = ["orders_in", "order_items_in", "payments_in"]
    outcome = ["orders_after_join", "orders_dropped_no_items", "orders_dropped_no_payment", "pct_kept"]
    stats = rec_ops.reconciliation_stats(rec).select(
        *[F.col(c).cast("double").alias(c) for c in volumes + outcome]
    )
    long = stats.unpivot([], volumes + outcome, "metric", "value").select(
        F.when(F.col("metric").isin(*volumes), F.lit("volumes")).otherwise(F.lit("outcome")).alias("section"),
        "metric",
        "value",
    )
    dups = duplicates.select(
        F.lit("duplicates").alias("section"), F.col("source").alias("metric"),
        F.col("duplicates_removed").cast("double").alias("value"),
    )
    return union_all([long, dups])


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    counted = counted_exports(spark, input_dir)
    s = already_loaded(spark, loaded_rows(counted))
    rec = rec_ops.reconcile(s.orders, s.items, s.payments, s.customers, s.products)
    return quality_report_from(rec, duplicate_counts(counted))
