"""Queries that show each loading step on its own: typing, schema checks, loaders,
duplicate counts, date conforming and the uncleaned merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.functions.dates import parse_timestamp_any
from marketrecon.functions.numbers import money_text
from marketrecon.functions.text import null_if_token
from marketrecon.operators import loaders
from marketrecon.operators.cleaning import map_null_tokens
from marketrecon.operators import quality
from marketrecon.plans.common import raw_exports
from marketrecon.sources.exports import (
    CUSTOMER_EXPORT,
    EXPORTS,
    ITEM_EXPORT,
    ORDER_EXPORT,
    PAYMENT_EXPORT,
    PRODUCT_EXPORT,
    read_export,
)
from marketrecon.sources.schema import schema_report


def typed_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """The item export with null tokens as null and money/integer text as numbers."""
    return loaders.typed_items(read_export(spark, input_dir, ITEM_EXPORT))


def validate_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whether each required column is present in each export (schemas only)."""
    return schema_report(spark, raw_exports(spark, input_dir))


def load_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return loaders.load_orders(read_export(spark, input_dir, ORDER_EXPORT))


def load_order_items(spark: SparkSession, input_dir: str) -> DataFrame:
    return loaders.load_order_items(read_export(spark, input_dir, ITEM_EXPORT))


def load_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    return loaders.load_payments(read_export(spark, input_dir, PAYMENT_EXPORT))


def load_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return loaders.load_customers(read_export(spark, input_dir, CUSTOMER_EXPORT))


def load_products(spark: SparkSession, input_dir: str) -> DataFrame:
    return loaders.load_products(read_export(spark, input_dir, PRODUCT_EXPORT))


def duplicate_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows read and exact copies removed, per export."""
    return quality.duplicate_counts(quality.counted_exports(raw_exports(spark, input_dir), EXPORTS))


def conform_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Purchase times parsed from any accepted format, day-first dates included."""
    raw = read_export(spark, input_dir, ORDER_EXPORT)
    return raw.select(
        "order_id",
        "exported_at",
        F.col("order_purchase_timestamp").alias("order_purchase_raw"),
        parse_timestamp_any("order_purchase_timestamp").alias("order_purchase_timestamp"),
    )


def raw_order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each stored order row with the summed price of item rows of exactly its order_id.

    No cleaning beyond null tokens and money typing: padded ids stay distinct, repeated
    rows count each time, all-null prices sum to 0.00, no item rows gives null.
    """
    orders = map_null_tokens(read_export(spark, input_dir, ORDER_EXPORT), ORDER_EXPORT.text_columns)
    items = read_export(spark, input_dir, ITEM_EXPORT).select(
        null_if_token("order_id").alias("order_id"), money_text("price").alias("price")
    )
    totals = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("price"), F.lit(0).cast("decimal(28,2)")).alias("price"))
    )
    return orders.join(totals, "order_id", "left").select(*ORDER_EXPORT.columns, "price")
