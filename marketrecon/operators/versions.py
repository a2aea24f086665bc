"""Choosing one row per key among snapshots and versions, and per-order history.

"Latest row per key" is an aggregation, not a window: ``max`` over a struct that starts
with ``exported_at`` and continues with the tie-break columns picks the winner, and as
an aggregate it combines map-side, so even a key with a huge number of versions is
reduced before the shuffle and never sorted whole in one task. Struct comparison is
field by field with nulls smallest, which is exactly the tie rule.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.session import materialize


def latest_per_key(df: DataFrame, key: str | list[str], order_cols: list[str]) -> DataFrame:
    """One row per non-null key: the row largest by ``order_cols`` compared in order.

    ``key`` is one column or several (a row with a null in any key column is dropped).
    Columns not named in ``order_cols`` are appended as final tie-breakers, so the
    choice never depends on row order. Output keeps the input's columns and order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    ranked = F.struct(*[F.col(c) for c in order_cols + rest])
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    best = df.where(present).groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


ORDER_TIE_COLUMNS = [
    "exported_at",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
CUSTOMER_TIE_COLUMNS = [
    "exported_at",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
]


def resolve_duplicates(orders: DataFrame) -> DataFrame:
    """The latest exported snapshot of each order (ties: larger later columns win)."""
    return latest_per_key(orders, "order_id", ORDER_TIE_COLUMNS)


def customer_versions(customers: DataFrame) -> DataFrame:
    """The latest exported version of each customer account."""
    return latest_per_key(customers, "customer_id", CUSTOMER_TIE_COLUMNS)


def merge_snapshots(orders: DataFrame) -> DataFrame:
    """One row per order: each column from its newest snapshot in which it isn't null.

    ``filled_columns`` names the columns that the newest snapshot lacks and an older one gives,
    ``filled_from`` when those were exported. One aggregation finds the newest row for each column.
    """
    columns = [c for c in orders.columns if c not in ("order_id", "exported_at")]
    rest = [c for c in columns if c not in ORDER_TIE_COLUMNS]
    row = F.struct(*ORDER_TIE_COLUMNS, *rest)
    found = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(row).alias("_new"), *[F.max(F.when(F.col(c).isNotNull(), row)).alias(f"_{c}") for c in columns])
    )
    filled = F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("name"),
                    F.when(F.col(f"_new.{c}").isNull(), F.col(f"_{c}.exported_at")).alias("at"),
                    (F.col(f"_new.{c}").isNull() & F.col(f"_{c}").isNotNull()).alias("filled"),
                )
                for c in columns
            ]
        ),
        lambda x: x["filled"],
    )
    values = {c: F.col(f"_{c}.{c}").alias(c) for c in columns} | {
        "order_id": F.col("order_id"),
        "exported_at": F.col("_new.exported_at"),
    }
    return found.select(
        *[values[c] for c in orders.columns],
        F.transform(filled, lambda x: x["name"]).alias("filled_columns"),
        F.transform(filled, lambda x: x["at"]).alias("filled_from"),
    )


def order_status_history(cleaned_orders: DataFrame) -> DataFrame:
    """Per order: statuses in export order (ties by status, null first) and the final one."""
    snaps = cleaned_orders.where(F.col("order_id").isNotNull())
    hist = snaps.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("exported_at", "order_status"))).alias("_s"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    statuses = F.transform("_s", lambda x: x["order_status"])
    return hist.select(
        "order_id",
        statuses.alias("statuses"),
        F.size("_s").cast("bigint").alias("n_snapshots"),
        "first_exported_at",
        "last_exported_at",
        F.element_at(statuses, -1).alias("final_status"),
    )


def replaced_rows(df: DataFrame, newest: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
    """The rows of ``df`` with a key that the one ``newest`` chooses replaced, copies included.

    Most keys have one row, so rows are compared only where a key has several.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = materialize(df.join(repeated, key, "left_semi").select(*df.columns), "several-rows")
    return several.exceptAll(newest(several))


def customer_history(customers: DataFrame) -> DataFrame:
    """Dated versions of each account: a new one whenever person, zip code, city or state changes.

    Of rows exported at the same time only the one :func:`customer_versions` prefers counts.
    ``valid_to`` is the next version's ``valid_from``, null for the current version.
    """
    values = CUSTOMER_TIE_COLUMNS[1:]
    exports = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "exported_at")
        .agg(F.max(F.struct(*values)).alias("now"))
    )
    by_time = Window.partitionBy("customer_id").orderBy("exported_at")
    versions = exports.withColumn("before", F.lag("now").over(by_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return versions.withColumn("valid_to", F.lead("exported_at").over(by_time)).select(
        "customer_id",
        *[F.col(f"now.{c}").alias(c) for c in values],
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
