"""What orders paid, spread over their lines and compared with what they cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.operators.rollups import item_rollup, payment_rollup
from marketrecon.operators.summaries import REVENUE_TYPE

#: Order of an order's lines when they compete for a leftover cent.
LINE_ORDER = ["order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "exported_at"]


def _cents(column: str) -> Column:
    return (F.col(column) * 100).cast("decimal(28,0)")


def line_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Lines of reconciled orders with their part of the amount paid, to the cent.

    Parts are proportional to price (equal if every price is zero) and cut to whole cents; the
    cents left over go to the lines that lost the largest fraction. Per order the parts sum to
    exactly the amount paid.
    """
    known = orders.select("order_id")
    paid = payment_rollup(payments).join(known, "order_id", "left_semi")
    of_order = Window.partitionBy("order_id")
    weighed = items.join(paid.select("order_id", _cents("total_paid").alias("cents")), "order_id").withColumn(
        "weight", F.when(F.sum("price").over(of_order) == 0, F.lit(1).cast("decimal(28,0)")).otherwise(_cents("price"))
    )
    product = "cast(cents * weight as decimal(38,0))"
    cut = weighed.withColumn("weights", F.sum("weight").over(of_order)).select(
        *items.columns, "cents", F.expr(f"{product} div weights").alias("whole"), F.expr(f"{product} % weights").alias("lost")
    )
    turn = F.row_number().over(of_order.orderBy(F.desc("lost"), *LINE_ORDER))
    left = F.col("cents") - F.sum("whole").over(of_order)
    part = F.col("whole") + F.when(turn <= left, 1).otherwise(0)
    return cut.select(*items.columns, (part.cast("decimal(26,0)") * F.expr("0.01BD")).cast("decimal(28,2)").alias("paid"))


def payment_gap_by_installments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconciled orders that paid less than price plus freight, by payment type and installments."""
    most = payments.where("order_id is not null").groupBy("order_id").agg(
        F.max("payment_installments").alias("payment_installments")
    )
    each = (
        item_rollup(items)
        .join(payment_rollup(payments), "order_id")
        .join(most, "order_id")
        .join(orders.select("order_id"), "order_id", "left_semi")
        .withColumn("gap", F.col("total_price") + F.col("total_freight") - F.col("total_paid"))
    )
    short = F.col("gap") > 0
    return each.groupBy("payment_type", "payment_installments").agg(
        F.count("*").alias("n_orders"),
        F.count_if(short).alias("n_short"),
        (F.count_if(short) / F.count("*")).alias("short_share"),
        F.sum(F.when(short, F.col("gap")).otherwise(0)).cast(REVENUE_TYPE).alias("shortfall"),
    )
