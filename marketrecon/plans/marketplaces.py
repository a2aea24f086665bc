"""Reconcile the order exports of several marketplaces, each with column names and dates of its own."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketrecon.functions.dates import DAY_FIRST_FORMAT, MONTH_FIRST_FORMAT
from marketrecon.operators.cleaning import conform_source
from marketrecon.operators.loaders import load_orders
from marketrecon.operators.reconcile import reconcile_latest
from marketrecon.plans.common import Loaded


def merge_order_exports(exports: Mapping[str, tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """One order export of several, with the ``marketplace`` each row is from.

    ``exports`` maps a marketplace to its export and the standard names of its columns. Whether it
    writes purchase dates day-first or month-first is settled by which of them reads more rows.
    """
    conformed = [
        conform_source(
            raw, names, ["order_purchase_timestamp"], ambiguous=(DAY_FIRST_FORMAT, MONTH_FIRST_FORMAT)
        ).withColumn("marketplace", F.lit(name))
        for name, (raw, names) in exports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)


def reconcile_marketplaces(exports: Mapping[str, tuple[DataFrame, Mapping[str, str]]], others: Loaded) -> DataFrame:
    """Each order of any marketplace once, reconciled with the shared lines, payments, customers and products."""
    orders = load_orders(merge_order_exports(exports))
    found = reconcile_latest(orders, others.items, others.payments, others.customers, others.products)
    return found.select("marketplace", *[c for c in found.columns if c != "marketplace"])
