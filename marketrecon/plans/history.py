"""Queries over snapshots and versions: latest rows per key and order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketrecon.operators import restatement
from marketrecon.operators import versions as V
from marketrecon.operators.components import identity_components
from marketrecon.operators.interpolate import interpolate_linear
from marketrecon.operators.loaders import clean_orders
from marketrecon.operators.reconcile import paid_latest_orders, reconcile_latest
from marketrecon.plans.common import load_all
from marketrecon.plans.loading import load_customers, load_orders, load_products
from marketrecon.sources.exports import ITEM_EXPORT, ORDER_EXPORT, PAYMENT_EXPORT, read_export


def resolve_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest exported snapshot of each loaded order."""
    return V.resolve_duplicates(load_orders(spark, input_dir))


def merge_order_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order once, with values its newest snapshot lacks taken from older ones."""
    return V.merge_snapshots(load_all(spark, input_dir).orders)


def customer_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest exported version of each loaded customer account."""
    return V.customer_versions(load_customers(spark, input_dir))


def order_status_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each order's statuses across its cleaned snapshots, every status kept."""
    return V.order_status_history(clean_orders(read_export(spark, input_dir, ORDER_EXPORT)))


def interpolate_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing product weights filled linearly over position within each category."""
    products = load_products(spark, input_dir).select(
        "product_id", "exported_at", "product_category_name", "product_weight_g"
    )
    return interpolate_linear(
        products, "product_weight_g", "product_category_name", ["product_id", "exported_at"]
    )


def customer_identity_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer accounts linked into persons through shared person ids, transitively."""
    return identity_components(load_customers(spark, input_dir))


def customer_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every account's dated address versions."""
    return V.customer_history(load_customers(spark, input_dir))


def address_at_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each reconciled order once, with the customer's address known when it was bought.

    A purchase before the account's first version takes that one. ``moved`` tells whether the
    city or state has changed since.
    """
    s = load_all(spark, input_dir)
    account = Window.partitionBy("customer_id")
    current = F.max(F.when(F.col("is_current"), F.struct("customer_city", "customer_state"))).over(account)
    first = F.col("valid_from").eqNullSafe(F.min("valid_from").over(account))
    versions = V.customer_history(s.customers).select(
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        (~F.struct("customer_city", "customer_state").eqNullSafe(current)).alias("moved"),
        F.when(~first, F.col("valid_from")).alias("starts"),
        F.col("valid_to").alias("ends"),
    )
    orders = paid_latest_orders(s.orders, s.items, s.payments).select(
        "order_id", F.col("customer_id").alias("buyer"), "order_purchase_timestamp", "total_paid"
    )
    known_then = F.expr(
        "buyer = customer_id and order_purchase_timestamp is not null"
        " and (starts is null or starts <= order_purchase_timestamp)"
        " and (ends is null or ends > order_purchase_timestamp)"
    )
    return orders.join(versions, known_then, "left").select(
        "order_id",
        F.col("buyer").alias("customer_id"),
        "order_purchase_timestamp",
        "total_paid",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "moved",
    )


def reconciled_changes(spark: SparkSession, input_dir: str, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """Orders that are new or different since the exports before ``cutoff``, with what changed."""
    s = load_all(spark, input_dir)
    sources = (s.orders, s.items, s.payments, s.customers, s.products)
    early = [df.where(F.col("exported_at") < F.lit(cutoff).cast("timestamp_ntz")) for df in sources]
    return restatement.changed_orders(reconcile_latest(*early), reconcile_latest(*sources))


def revenue_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders and revenue of each purchase month as they stood after each month's exports."""
    s = load_all(spark, input_dir)
    months = restatement.export_months(*[s.raw(x.name) for x in (ORDER_EXPORT, ITEM_EXPORT, PAYMENT_EXPORT)])
    return restatement.revenue_restatement(months, s.orders, s.items, s.payments)
