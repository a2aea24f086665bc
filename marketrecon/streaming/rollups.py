"""Per-order and per-month results kept up to date by streams.

The batch rollups are reused unchanged on streaming input: Spark keeps their
aggregation buffers in the state store and emits the orders an epoch changed.
Distinct counts, which streaming aggregation does not support, are kept as counts per
(month, order) and finished when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.operators.rollups import item_rollup, payment_rollup
from marketrecon.operators.summaries import month_start
from marketrecon.streaming.changelog import current_table

ITEM_ROLLUP_COLUMNS = ["order_id", "total_price", "total_freight", "n_items"]
PAYMENT_ROLLUP_COLUMNS = ["order_id", "total_paid", "payment_type"]


def item_rollup_stream(clean_items: DataFrame) -> DataFrame:
    return item_rollup(clean_items)


def payment_rollup_stream(clean_payments: DataFrame) -> DataFrame:
    return payment_rollup(clean_payments)


def monthly_order_counts_stream(clean_orders: DataFrame) -> DataFrame:
    """Rows per (purchase month, order): late rows update the month they belong to."""
    dated = clean_orders.where(F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy(month_start("order_purchase_timestamp").alias("month"), "order_id").agg(
        F.count(F.lit(1)).alias("n")
    )


def item_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    return current_table(spark, path, ["order_id"], ITEM_ROLLUP_COLUMNS)


def payment_rollup_table(spark: SparkSession, path: str) -> DataFrame:
    return current_table(spark, path, ["order_id"], PAYMENT_ROLLUP_COLUMNS)


def monthly_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """Per month: cleaned dated rows, and distinct orders among them."""
    counts = current_table(spark, path, ["month", "order_id"], ["month", "order_id", "n"])
    return counts.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_if(F.col("order_id").isNotNull()).cast("bigint").alias("n_orders"),
    )
