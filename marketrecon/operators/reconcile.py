"""Reconciliation: one row per order snapshot and customer version that has both
order lines and payments, with its totals, customer attributes and dominant category.

Plan shape. The three rollups and the orders are all partitioned on ``order_id``, so the
``order_id`` joins run as one co-partitioned stage; the customer join comes last, after
the filter has removed unreconciled orders, so only surviving rows are shuffled by
``customer_id``. Statistics are taken from the same annotated orders before the filter.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketrecon.functions.text import sql_ident
from marketrecon.operators.rollups import dominant_category, item_rollup, payment_rollup
from marketrecon.operators.versions import customer_versions, resolve_duplicates

ORDER_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "exported_at",
)
ROLLUP_COLUMNS: tuple[str, ...] = (
    "total_price",
    "total_freight",
    "n_items",
    "total_paid",
    "payment_type",
)
CUSTOMER_COLUMNS: tuple[str, ...] = (
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
)
RECONCILED_COLUMNS: tuple[str, ...] = (
    ORDER_COLUMNS + ROLLUP_COLUMNS + CUSTOMER_COLUMNS + ("dominant_category",)
)


@dataclass(frozen=True)
class Reconciliation:
    """The annotated orders before the filter, and the reconciled rows after it."""

    annotated: DataFrame
    reconciled: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def undeclared_columns(df: DataFrame, declared: tuple[str, ...]) -> list[str]:
    """Columns of an export beyond its declared ones, in table order."""
    return [c for c in df.columns if c not in declared]


def _apart(df: DataFrame, declared: tuple[str, ...], taken: Iterable[str], prefix: str) -> DataFrame:
    """``df`` with ``prefix`` before undeclared columns whose names the result already has."""
    used = {c.lower() for c in taken}
    names = {}
    for c in undeclared_columns(df, declared):
        names[c] = c
        while names[c].lower() in used:
            names[c] = prefix + names[c]
        used.add(names[c].lower())
    return df.withColumnsRenamed({c: n for c, n in names.items() if c != n})


def annotate_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with their item and payment rollups attached (null where missing)."""
    orders = _apart(orders, ORDER_COLUMNS, RECONCILED_COLUMNS, "order_")
    return orders.join(item_rollup(items), "order_id", "left").join(
        payment_rollup(payments), "order_id", "left"
    )


def finish_reconciliation(
    annotated: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Drop unreconciled orders, then attach dominant category and customer versions.

    Undeclared columns of orders and customers stay, after the declared ones of their export. One
    whose name is taken gets ``order_`` or ``customer_`` before it.
    """
    kept = annotated.where(F.col("total_price").isNotNull() & F.col("total_paid").isNotNull())
    kept = kept.join(dominant_category(items, products), "order_id", "left")
    of_orders = undeclared_columns(annotated, ORDER_COLUMNS + ROLLUP_COLUMNS)
    attrs = _apart(
        customers.drop("exported_at"), ("customer_id", *CUSTOMER_COLUMNS), [*RECONCILED_COLUMNS, *of_orders], "customer_"
    )
    of_customers = undeclared_columns(attrs, ("customer_id", *CUSTOMER_COLUMNS))
    columns = [*ORDER_COLUMNS, *of_orders, *ROLLUP_COLUMNS, *CUSTOMER_COLUMNS, *of_customers, "dominant_category"]
    return kept.join(attrs, "customer_id", "left").select(*[F.col(sql_ident(c)) for c in columns])


def reconcile(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> Reconciliation:
    """Reconcile loaded sources; returns both the pre-filter and the final tables."""
    annotated = annotate_orders(orders, items, payments)
    reconciled = finish_reconciliation(annotated, items, customers, products)
    return Reconciliation(annotated, reconciled, orders, items, payments)


def reconcile_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The reconciled table alone."""
    return reconcile(orders, items, payments, customers, products).reconciled


def reconcile_latest(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """The reconciled table with each order once: its newest snapshot and newest customer version."""
    return reconcile_orders(resolve_duplicates(orders), items, payments, customer_versions(customers), products)


def paid_latest_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The orders of :func:`reconcile_latest` with their rollups, without customer and category."""
    annotated = annotate_orders(resolve_duplicates(orders), items, payments)
    return annotated.where(F.col("total_price").isNotNull() & F.col("total_paid").isNotNull())


STATS_COLUMNS: tuple[str, ...] = (
    "orders_in",
    "order_items_in",
    "payments_in",
    "orders_after_join",
    "orders_dropped_no_items",
    "orders_dropped_no_payment",
)


def _metric(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def stats_long(rec: Reconciliation) -> DataFrame:
    """The six counts as (metric, value) rows; each is one global aggregate."""
    outcome = rec.annotated.agg(
        F.count(F.lit(1)).alias("orders_in"),
        F.count_if(F.col("total_price").isNull()).alias("orders_dropped_no_items"),
        F.count_if(F.col("total_paid").isNull()).alias("orders_dropped_no_payment"),
    ).unpivot([], ["orders_in", "orders_dropped_no_items", "orders_dropped_no_payment"], "metric", "value")
    parts = [
        outcome.select("metric", F.col("value").cast("bigint").alias("value")),
        _metric(rec.items, "order_items_in", F.count(F.lit(1))),
        _metric(rec.payments, "payments_in", F.count(F.lit(1))),
        _metric(rec.reconciled, "orders_after_join", F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pct_kept(kept: Column, total: Column) -> Column:
    """100 * kept / total rounded half-even to one decimal; 0.0 when total is 0."""
    ratio = F.try_divide(kept.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.coalesce(F.bround(ratio, 1), F.lit(0)).cast("decimal(10,1)")


def pct_kept_value(kept: int, total: int) -> Decimal:
    """The same rule as ``pct_kept`` for counts already on the driver."""
    if total == 0:
        return Decimal("0.0")
    return (Decimal(100 * kept) / Decimal(total)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)


def reconciliation_stats(rec: Reconciliation) -> DataFrame:
    """One row: the six counts and pct_kept."""
    long = stats_long(rec)
    wide = long.agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in STATS_COLUMNS]
    )
    return wide.withColumn("pct_kept", pct_kept(F.col("orders_after_join"), F.col("orders_in")))
