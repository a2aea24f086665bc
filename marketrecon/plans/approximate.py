"""Approximate and sampled views of the reconciled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.operators.sampling import sample_groups
from marketrecon.operators.summaries import month_start, top_n
from marketrecon.plans.common import reconciled
from marketrecon.plans.loading import load_order_items

# Relative standard deviation of the HyperLogLog++ sketch behind distinct buyer counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_distinct_buyers_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated distinct persons and exact row count per purchase month."""
    rows = reconciled(spark, input_dir).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("customer_unique_id").isNotNull()
    )
    return rows.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("bigint").alias("distinct_buyers"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the amount paid per order row."""
    values = (
        reconciled(spark, input_dir)
        .select("order_id", "exported_at", "total_paid")
        .distinct()
        .select(F.col("total_paid").cast("double").alias("v"))
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.agg(q.alias("q"), F.count(F.lit(1)).alias("n_values")).select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "n_values",
    )


def approx_top_products(spark: SparkSession, input_dir: str, k: int = 20) -> DataFrame:
    """The products on the most cleaned lines, ranked.

    Counts are exact: a grouped count combines map-side, so even the hottest product
    reaches the reducer as one partial count per task, and the top-k is distributed.
    """
    counts = (
        load_order_items(spark, input_dir)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    ranked = top_n(counts, [F.col("n_lines").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "n_lines")


def reconciled_sample(
    spark: SparkSession, input_dir: str, seed: int = 42, fraction: float = 0.01
) -> DataFrame:
    """All reconciled rows of a reproducible random 1% of orders."""
    return sample_groups(reconciled(spark, input_dir), "order_id", fraction, seed)
