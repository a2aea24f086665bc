"""Report queries over the reconciled table and the cleaned sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.operators import payments
from marketrecon.operators import summaries as S
from marketrecon.operators.lookup import translate_categories as _translate
from marketrecon.operators.lookup import untranslated_categories as _untranslated
from marketrecon.operators.reconcile import paid_latest_orders
from marketrecon.operators.versions import customer_versions
from marketrecon.plans.common import load_all, reconciled, translation
from marketrecon.plans.loading import load_order_items as _items
from marketrecon.plans.loading import load_orders as _orders
from marketrecon.plans.loading import load_payments as _payments
from marketrecon.plans.loading import load_products as _products
from marketrecon.operators.loaders import ALLOWED_STATUSES, clean_orders
from marketrecon.sources.exports import ORDER_EXPORT, read_export


def monthly_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.monthly_volume(reconciled(spark, input_dir))


def daily_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.daily_volume(reconciled(spark, input_dir))


def monthly_state_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.monthly_state_volume(reconciled(spark, input_dir))


def monthly_category_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.monthly_category_revenue(reconciled(spark, input_dir))


def month_over_month_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.month_over_month_growth(S.monthly_volume(reconciled(spark, input_dir)))


def running_state_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.running_state_revenue(S.monthly_state_volume(reconciled(spark, input_dir)))


def state_category_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.state_category_revenue(reconciled(spark, input_dir))


def state_category_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.state_category_pivot(reconciled(spark, input_dir))


def pivot_head(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.pivot_head(S.state_category_revenue(reconciled(spark, input_dir)))


def top_categories_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.top_categories_by_state(S.state_category_revenue(reconciled(spark, input_dir)))


def revenue_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.revenue_by_city(reconciled(spark, input_dir))


def state_revenue_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.state_revenue_share(reconciled(spark, input_dir))


def delivery_days_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.delivery_days_by_state(reconciled(spark, input_dir))


def amount_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.amount_mismatch(reconciled(spark, input_dir))


def buyer_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.buyer_summary(reconciled(spark, input_dir))


def top_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.top_buyers(S.buyer_summary(reconciled(spark, input_dir)))


def english_category_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.english_category_revenue(reconciled(spark, input_dir), translation(spark, input_dir))


def status_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per trimmed status as exported: rows, whether it is allowed, rows reconciled."""
    cleaned = clean_orders(read_export(spark, input_dir, ORDER_EXPORT))
    per_status = cleaned.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_rows"))
    rec = reconciled(spark, input_dir).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_reconciled")
    )
    # Null statuses are a group of their own; a null-safe join keeps their row count.
    joined = per_status.join(rec, per_status["order_status"].eqNullSafe(rec["order_status"]), "left")
    return joined.select(
        per_status["order_status"],
        F.col("n_rows").cast("bigint"),
        F.coalesce(per_status["order_status"].isin(*ALLOWED_STATUSES), F.lit(False)).alias("allowed"),
        F.coalesce(F.col("n_reconciled"), F.lit(0)).cast("bigint").alias("n_reconciled"),
    )


def payment_type_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _payments(spark, input_dir).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("payment_value").alias("total_value"),
    )


def installment_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return _payments(spark, input_dir).groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("payment_value").alias("total_value"),
    )


def _line_sales(items: DataFrame, key: str) -> DataFrame:
    return (
        items.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def product_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines, orders, revenue and freight per product over every cleaned line."""
    return _line_sales(_items(spark, input_dir), "product_id")


def seller_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    return _line_sales(_items(spark, input_dir), "seller_id")


def export_lag_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many days after purchase order rows get exported, per purchase month."""
    rows = _orders(spark, input_dir).where(F.col("order_purchase_timestamp").isNotNull()).select(
        S.month_start("order_purchase_timestamp").alias("month"),
        S.days_between("order_purchase_timestamp", "exported_at").alias("lag"),
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("lag").alias("avg_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.min("lag").alias("min_lag_days"),
    )


def translate_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return _translate(_products(spark, input_dir), translation(spark, input_dir))


def untranslated_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    return _untranslated(_products(spark, input_dir), translation(spark, input_dir))


def seller_mismatch_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per seller: reconciled orders carrying its lines, and the share whose payments do
    not equal their item price plus freight.

    An order counts once per seller however many of that seller's lines it has; each
    reconciled order snapshot is judged on its own totals. Orders are reduced to one row
    (snapshot and mismatch counts) and lines to one row per (order, seller) before they
    meet, so neither side of the join repeats.
    """
    diff = F.col("total_paid") - (F.col("total_price") + F.col("total_freight"))
    snapshots = (
        reconciled(spark, input_dir)
        .select("order_id", "exported_at", "total_price", "total_freight", "total_paid")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("snapshots"), F.count_if(diff != 0).alias("mismatched_snapshots"))
    )
    sellers = (
        _items(spark, input_dir)
        .where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )
    per_seller = sellers.join(snapshots, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("snapshots").cast("bigint").alias("n_snapshots"),
        F.sum("mismatched_snapshots").cast("bigint").alias("n_mismatched"),
    )
    return per_seller.withColumn(
        "mismatch_share", F.col("n_mismatched").cast("double") / F.col("n_snapshots").cast("double")
    )


def buyer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """For persons who first bought in the same month: buyers, orders and revenue of later months."""
    s = load_all(spark, input_dir)
    persons = customer_versions(s.customers).select("customer_id", "customer_unique_id")
    return S.buyer_cohorts(paid_latest_orders(s.orders, s.items, s.payments).join(persons, "customer_id"))


def line_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines of reconciled orders with their part of the amount paid."""
    s = load_all(spark, input_dir)
    return payments.line_payments(s.orders, s.items, s.payments)


def payment_gap_by_installments(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often and how far orders are underpaid, by payment type and installments."""
    s = load_all(spark, input_dir)
    return payments.payment_gap_by_installments(s.orders, s.items, s.payments)
