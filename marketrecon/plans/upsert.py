"""A current-state order table maintained by merging export batches.

Each batch is cleaned like the order export, then merged with the current state by the
same rule that resolves snapshots (latest ``exported_at`` wins, ties by the later
columns). Because that rule is a maximum, merging is order-independent and idempotent:
any split of the export, applied in any order and with batches replayed, ends in the
same table, and an older late row never replaces newer state. The table is kept in buckets
of the order id, and a merge reads and writes only those of its batch. Every merge commits
a new version, so a stopped merge leaves the previous state intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketrecon.operators.loaders import load_orders
from marketrecon.operators.versions import resolve_duplicates
from marketrecon.session import materialize
from marketrecon.sources.buckets import N_BUCKETS, BucketedTables, bucket_count, buckets_with


def current_orders(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed state, or None before the first merge."""
    tables = BucketedTables(spark, root)
    return None if tables.version is None else tables.read("orders")


def merge_order_batch(spark: SparkSession, root: str, raw_batch: DataFrame, n_buckets: int = N_BUCKETS) -> int:
    """Merge one raw batch of the order export into the table at ``root``; returns the version.

    ``n_buckets`` counts in the first merge.
    """
    tables, n = BucketedTables(spark, root), bucket_count(spark, root, n_buckets)
    merged = incoming = materialize(resolve_duplicates(load_orders(raw_batch)), "merged-orders")
    touched = buckets_with(incoming, "order_id", n)
    if tables.version is not None:
        merged = resolve_duplicates(tables.read("orders", touched).unionByName(incoming))
    return tables.replace({"orders": (merged, "order_id")}, touched, n, {})
