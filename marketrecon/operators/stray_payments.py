"""Finding the order that a payment without a usable order id belongs to.

A payment fits an order whose lines cost exactly what was paid, if it was exported within some
days of the purchase. Pairs are never listed. Orders open and close in time, and payments are
counted as they pass: the number of orders open at a payment is the number it fits, and the
payments that pass while an order is open are those that fit it. Only a payment and an order
that have nobody else are then joined.

Time is cut into periods as long as an order stays open, so an amount that many orders share is
spread over as many tasks as there are periods, and equal amounts at equal times are one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketrecon.operators.rollups import item_rollup, payment_rollup
from marketrecon.operators.versions import resolve_duplicates
from marketrecon.session import materialize

#: Days from purchase to payment export, at most.
WINDOW_DAYS = 7


def stray_payments(payments: DataFrame, exported_orders: DataFrame) -> DataFrame:
    """Payments whose order id is null or that of no exported order."""
    known = exported_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return payments.join(known, "order_id", "left_anti").select(*payments.columns)


def open_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """(``order_id``, ``bought``, ``amount``): newest snapshots of orders with lines but no payment."""
    unpaid = resolve_duplicates(orders).join(payment_rollup(payments), "order_id", "left_anti")
    return unpaid.join(item_rollup(items), "order_id").select(
        "order_id",
        F.col("order_purchase_timestamp").alias("bought"),
        (F.col("total_price") + F.col("total_freight")).alias("amount"),
    ).where(F.col("bought").isNotNull())


def _passing(strays: DataFrame, unpaid: DataFrame, days: int) -> DataFrame:
    """Payments and the opening and closing of orders in time, with what came before them.

    ``step`` is 0 where orders open, 1 for payments and 2 where orders close. ``n_open`` and
    ``only`` are the number of open orders and, if that is one, its print. ``n_paid`` counts
    the payments so far.
    """
    period = F.floor(F.unix_date(F.to_date("at")) / days)
    paid = strays.groupBy(F.col("payment_value").alias("amount"), F.col("exported_at").alias("at")).agg(F.count("*").alias("n"))
    paid = paid.selectExpr("amount", "at", "1 as step", "n as paid", "0L as opened", "0L as print", "at as bought")
    bought = unpaid.groupBy("amount", F.col("bought").alias("at")).agg(
        F.count("*").alias("n"), F.bit_xor("print").alias("print")
    )
    # An order is open in the period of its purchase and in the next one.
    bought = bought.withColumn("period", F.explode(F.array(period, period + 1)))
    opening = bought.selectExpr("amount", "at", "0 as step", "0L as paid", "n as opened", "print", "at as bought", "period")
    closing = bought.selectExpr(
        "amount", f"at + interval '{days}' day as at", "2 as step", "0L as paid", "-n as opened", "print", "at as bought", "period"
    )
    so_far = "over (partition by amount, period order by at, step rows between unbounded preceding and current row)"
    return paid.withColumn("period", period).unionByName(opening).unionByName(closing).selectExpr(
        "*",
        f"sum(opened) {so_far} as n_open",
        f"bit_xor(print) {so_far} as only",
        f"sum(paid) {so_far} as n_paid",
    )


def match_stray_payments(strays: DataFrame, unpaid: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``strays`` with the number of ``unpaid`` orders each fits, and its order if there is no doubt.

    ``matched_order_id`` is null if a payment fits several orders, or its order fits several
    payments. No order is matched twice. Equal payments all stay, and count as several.
    """
    amount = strays.schema["payment_value"].dataType
    # An amount beyond the type of payments equals none of them.
    unpaid = unpaid.select(
        "order_id", "bought", F.expr(f"try_cast(amount as {amount.simpleString()})").alias("amount"),
        F.xxhash64("order_id").alias("print"),
    ).where(F.col("amount").isNotNull())
    passing = _passing(strays, unpaid, days)
    paid_while_open = F.sum(F.when(F.col("step") == 2, F.col("n_paid")).otherwise(-F.col("n_paid")))
    single = (
        passing.where("step != 1").groupBy("amount", "bought").agg(paid_while_open.alias("n_fitting")).where("n_fitting = 1")
    )
    certain = unpaid.join(single, ["amount", "bought"]).select(
        F.col("amount").alias("order_amount"), "bought", F.col("print").alias("order_print"), "order_id"
    )
    places = passing.where("step = 1 and n_open > 0").select(
        "amount", "at", "n_open", F.when(F.col("n_open") == 1, F.col("only")).alias("only")
    )
    fits = F.expr(f"amount = order_amount and only = order_print and at between bought and bought + interval '{days}' day")
    matched = places.join(certain, fits, "left").select(
        F.col("amount").alias("payment_value"),
        F.col("at").alias("exported_at"),
        F.col("n_open").alias("n_candidates"),
        F.col("order_id").alias("matched_order_id"),
    )
    return strays.join(matched, ["payment_value", "exported_at"], "left").select(
        *strays.columns, F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"), "matched_order_id"
    )


def find_orders_of_strays(
    exported_orders: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """:func:`match_stray_payments` for loaded exports; ``exported_orders`` has orders of every status."""
    strays = materialize(stray_payments(payments, exported_orders), "stray-payments")
    unpaid = materialize(open_orders(orders, items, payments), "unpaid-orders")
    return match_stray_payments(strays, unpaid, days)
