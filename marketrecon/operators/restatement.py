"""How reconciled orders change as later exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.operators.reconcile import RECONCILED_COLUMNS
from marketrecon.operators.summaries import REVENUE_TYPE, month_start
from marketrecon.operators.versions import ORDER_TIE_COLUMNS, latest_per_key


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ from ``before``, with the differing columns.

    Both hold one row per order. Two nulls are equal.
    """
    values = [c for c in RECONCILED_COLUMNS if c != "order_id"]
    old = before.select("order_id", F.struct(*values).alias("old"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in values]
    is_new = F.col("old").isNull()
    compared = after.join(old, "order_id", "left").withColumn(
        "changed_columns", F.when(is_new, F.expr("cast(array() as array<string>)")).otherwise(F.array_compact(F.array(*differs)))
    )
    return compared.where(is_new | (F.size("changed_columns") > 0)).select(
        "order_id", F.when(is_new, "new").otherwise("changed").alias("change"), "changed_columns", *values
    )


def export_months(*exports: DataFrame) -> DataFrame:
    """The calendar months in which any of the raw exports has a row."""
    months = [df.select(month_start(F.col("exported_at")).alias("export_month")).distinct() for df in exports]
    out = months[0]
    for m in months[1:]:
        out = out.union(m)
    return out.where("export_month is not null").distinct()


def revenue_restatement(months: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and revenue per purchase month as they stood at the end of each export month.

    The orders are reconciled once, not once for each month. Per order, each export month's
    rows give a change of state (newest snapshot, any line, amount paid so far). A change takes
    the order's earlier contribution out of its purchase month and adds the new one, and the
    running total of these differences is the figure at each month's end.
    """
    place = ["order_id", "export_month"]
    month = month_start("exported_at").alias("export_month")
    snapshots = latest_per_key(orders.select("*", month), place, ORDER_TIE_COLUMNS).select(
        *place, F.struct(month_start("order_purchase_timestamp").alias("month")).alias("snapshot")
    )
    lines = items.where("order_id is not null").groupBy("order_id", month).agg(F.lit(True).alias("has_lines"))
    paid = payments.where("order_id is not null").groupBy("order_id", month).agg(F.sum("payment_value").alias("paid"))
    steps = (
        snapshots.unionByName(lines, allowMissingColumns=True)
        .unionByName(paid, allowMissingColumns=True)
        .groupBy(*place)
        .agg(F.max("snapshot").alias("snapshot"), F.max("has_lines").alias("has_lines"), F.sum("paid").alias("paid"))
    )
    by_time = Window.partitionBy("order_id").orderBy("export_month")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = steps.select(
        *place,
        F.last("snapshot", ignorenulls=True).over(so_far).alias("snapshot"),
        F.max("has_lines").over(so_far).alias("has_lines"),
        F.sum("paid").over(so_far).cast(REVENUE_TYPE).alias("paid"),
    ).select(
        *place,
        F.when(F.col("has_lines") & F.col("paid").isNotNull(), F.struct("snapshot.month", F.lit(1).alias("n"), "paid")).alias("now"),
    )
    undone = F.expr(f"struct(before.month, -before.n as n, cast(-before.paid as {REVENUE_TYPE}) as paid)")
    changes = (
        states.withColumn("before", F.lag("now").over(by_time))
        .select("export_month", F.explode(F.array("now", undone)).alias("c"))
        .where("c.month is not null")
        .groupBy(F.col("c.month").alias("purchase_month"), "export_month")
        .agg(F.sum("c.n").alias("n"), F.sum("c.paid").alias("paid"))
    )
    of_month = Window.partitionBy("purchase_month").orderBy("export_month")
    running = of_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = months.agg(F.max("export_month").alias("last")).scalar()
    totals = changes.select(
        "purchase_month",
        "export_month",
        F.sum("n").over(running).alias("order_count"),
        F.sum("paid").over(running).cast(REVENUE_TYPE).alias("revenue"),
        F.lead("export_month").over(of_month).alias("next"),
    ).withColumn("until", F.coalesce(F.add_months("next", -1), last))
    # A month's figures stand until the next change; only months with exports are reported.
    every = F.explode(F.sequence("export_month", "until", F.expr("interval 1 month"))).alias("export_month")
    return totals.where("order_count > 0").select("purchase_month", every, "order_count", "revenue").join(
        months, "export_month", "left_semi"
    ).select("purchase_month", "export_month", "order_count", "revenue")
