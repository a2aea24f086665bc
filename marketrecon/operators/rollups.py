"""Per-order rollups of lines and payments, and each order's dominant category.

All three group by ``order_id`` after dropping null keys (a null key forms no group),
so their outputs share one hash partitioning and the joins that attach them to orders
need no further shuffle on their side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_CATEGORY = "unknown"


def item_rollup(items: DataFrame) -> DataFrame:
    """One row per order: total_price, total_freight and n_items (lines naming a product)."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("total_price"),
            F.sum("freight_value").alias("total_freight"),
            F.count("product_id").alias("n_items"),
        )
    )


def most_frequent(value: str) -> Column:
    """The non-null value on the most rows of a group; ties go to the smallest value.

    Strings compare by code point. Null when every value of the group is null.
    """
    return F.mode(value, deterministic=True)


def first_seen_mode(df: DataFrame, key: str, value: str, order_col: str) -> DataFrame:
    """One row per key: its most frequent non-null value, or of several the one seen first.

    A value is seen where its lowest ``order_col`` is; null places come last, and what is still
    tied goes to the smallest value. Rows are counted per key and value before values meet.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"))
    rank = F.struct(-F.col("_n"), F.col("_first").isNull(), F.col("_first"), F.col(value))
    return counts.groupBy(key).agg(F.min_by(value, F.when(F.col(value).isNotNull(), rank)).alias(value))


def payment_rollup(payments: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per order: total_paid and the most frequent payment_type (by rows).

    Of equally frequent types the smallest is taken, or with ``order_col`` the first in its order.
    """
    if order_col:
        paid = payments.where(F.col("order_id").isNotNull())
        totals = paid.groupBy("order_id").agg(F.sum("payment_value").alias("total_paid"))
        return totals.join(first_seen_mode(paid, "order_id", "payment_type", order_col), "order_id")
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("total_paid"),
            most_frequent("payment_type").alias("payment_type"),
        )
    )


def dominant_category(items: DataFrame, products: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per order: the category most of its lines carry, ``unknown`` if none.

    Each line is paired with every version of its product, so a product exported twice
    counts twice; a line with no product match counts as a null category. The product
    side is joined without a hint: adaptive execution broadcasts it when its measured
    size is small and otherwise splits the partitions of hot products. Of equally frequent
    categories the smallest is taken, or with ``order_col``, a column of the lines, the first.
    """
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id", *([order_col] if order_col else []))
    versions = products.select("product_id", "product_category_name")
    paired = lines.join(versions, "product_id", "left")
    if order_col:
        modes = first_seen_mode(paired, "order_id", "product_category_name", order_col)
        return modes.select("order_id", F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY)).alias("dominant_category"))
    return paired.groupBy("order_id").agg(
        F.coalesce(most_frequent("product_category_name"), F.lit(UNKNOWN_CATEGORY)).alias(
            "dominant_category"
        )
    )
