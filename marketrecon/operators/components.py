"""Connected components of a bipartite graph, by iterated minimum-label propagation.

Nodes are the distinct values of two columns (say accounts and persons); each row is
an edge between its two values. Every account starts labelled with itself; each round
gives every person the smallest label among its accounts, then every account the
smallest label among its persons. Labels only decrease, and the loop stops when a
round changes nothing, which happens after at most half the graph's diameter rounds.
Each round is two joins and two aggregations grouped by node (never by component), so
a component holding a large share of the graph is still spread over all tasks. The
labels are written out every round to keep the plan from growing with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketrecon.session import materialize


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component) for every distinct non-null ``left`` value.

    The component id is the smallest ``left`` value reachable through shared ``right``
    values. A ``left`` value with no non-null partner is a component of its own.
    """
    nodes = edges.select(left).where(F.col(left).isNotNull()).distinct()
    links = (
        edges.select(left, right)
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .distinct()
    )
    links = materialize(links, "component-links")
    labels = materialize(nodes.select(left, F.col(left).alias("label")), "component-labels")
    while True:
        right_labels = links.join(labels, left).groupBy(right).agg(F.min("label").alias("label"))
        proposed = links.join(right_labels, right).groupBy(left).agg(F.min("label").alias("proposed"))
        updated = (
            labels.join(proposed, left, "left")
            .select(
                left,
                F.least("label", F.coalesce("proposed", "label")).alias("label"),
                (F.coalesce(F.col("proposed") < F.col("label"), F.lit(False))).alias("_changed"),
            )
        )
        updated = materialize(updated, "component-labels")
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def identity_components(customers: DataFrame) -> DataFrame:
    """Accounts grouped into persons: one row per account with its component's sizes."""
    comp = bipartite_components(customers, "customer_id", "customer_unique_id")
    members = customers.select("customer_id", "customer_unique_id").join(comp, "customer_id")
    sizes = members.groupBy("component").agg(
        F.count_distinct("customer_id").alias("n_accounts"),
        F.count_distinct("customer_unique_id").alias("n_persons"),
    )
    return comp.join(sizes, "component").select(
        "customer_id",
        F.col("component").alias("component_id"),
        F.col("n_accounts").cast("bigint"),
        F.col("n_persons").cast("bigint"),
    )
