"""Merkle manifest of a document table, with a proof for every document.

Documents are leaves of one tree for each source, in order of their ids; every ``FANOUT``
consecutive nodes of a level become one node above. The roots of the sources, in order of their
names, form the topmost tree in the same way. Whoever knows the root can check a single document
with its proof: the digests beside the way up.

Proofs are found by pointer jumping. Each node above the leaves starts with a pointer to its
parent and the digests beside it. Joining the table with itself replaces a pointer by that of the
node it points to and appends that node's digests, so that distances double until every pointer
is at the root. Leaves of one run share all but the lowest step; it is added last, and long
proofs are not shuffled for each leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.session import materialize

FANOUT = 16
#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST = 64  # characters of a digest
_BITS = FANOUT.bit_length() - 1
_TOP = -1  # the tree over the roots of the sources
_ROW_BITS = 33  # of monotonically_increasing_id, below the partition


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of joined texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row's ``FIELDS``; ``changed`` gives other values for some of them.

    Each value is preceded by its number of UTF-8 bytes, so that rows of different values never
    give the same text. A null is a dash.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values])


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``tree``, its number of leaves ``n`` and their place ``pos`` in it.

    Rows are sorted in slices, and a table with one row for each source and slice tells how many
    leaves of the source come before. Equal ids are in order of their digests.
    """
    order = ["source", "doc_id", "leaf"]
    sorted_ = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(sorted_.select("*", F.monotonically_increasing_id().alias("at")), "manifest-order")
    rows = rows.withColumn("slice", F.shiftright("at", _ROW_BITS))
    of_source = Window.partitionBy("source")
    before = of_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        rows.groupBy("source", "slice")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("source").alias("of"),
            F.col("slice").alias("part"),
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(of_source).alias("n"),
            (F.dense_rank().over(Window.orderBy("source")) - 1).alias("tree"),
        )
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))
    return rows.join(slices, same).select("tree", "n", (F.col("at") + F.col("shift")).alias("pos"), "leaf", "kept")


def _runs(nodes: DataFrame, digest_name: str, *carried: str) -> DataFrame:
    """Up to ``FANOUT`` consecutive nodes of a tree in one row, with their joined digests ``run``."""
    members = F.sort_array(F.collect_list(F.struct("pos", digest_name, *carried)))
    runs = nodes.groupBy("tree", F.shiftright("pos", _BITS).alias("above")).agg(
        members.alias("members"), F.first("n").alias("n")
    )
    return runs.select("tree", F.col("above").alias("pos"), "n", "members", F.array_join(f"members.{digest_name}", "").alias("run"))


def _step(run: Column, i: Column) -> Column:
    """The digests before and after member ``i`` (from 0) of a run."""
    return F.struct(
        F.substring(run, F.lit(1), i * _DIGEST).alias("before"),
        F.substring(run, (i + 1) * _DIGEST + 1, F.lit(FANOUT * _DIGEST)).alias("after"),
    )


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build trees upwards from ``nodes`` (tree, pos, n, id, hash).

    Returns, for each level, the pointers of its nodes to their parents, and the roots.
    """
    pointers, roots = [], [nodes.where("n = 1").select("tree", "id", "hash")]
    level = 1
    while not (open_ := nodes.where("n > 1")).isEmpty():
        level += 1
        runs = materialize(_runs(open_, "hash", "id"), "manifest-level")
        ident = F.struct("tree", F.lit(level).alias("level"), "pos")
        pointers.append(
            runs.select(ident.alias("up"), "run", F.posexplode("members").alias("i", "member")).select(
                "member.id", "up", F.array(_step(F.col("run"), F.col("i"))).alias("path")
            )
        )
        nodes = runs.select(
            "tree", "pos", F.ceil(F.col("n") / FANOUT).alias("n"), ident.alias("id"), digest(F.col("run")).alias("hash")
        )
        roots.append(nodes.where("n = 1").select("tree", "id", "hash"))
    out = roots[0]
    for found in roots[1:]:
        out = out.unionByName(found)
    return pointers, out


def _jump(levels: list[DataFrame]) -> DataFrame:
    """The way from each node to the root: ``id`` and ``path``.

    After ``k`` rounds pointers span ``2**k`` levels, so only nodes above that can be met.
    Many nodes then share an ancestor, but there are ever fewer of these: the join broadcasts
    them if their measured size allows, and else splits the partitions of frequent ones.
    """
    pointers = levels[0]
    for level in levels[1:]:
        pointers = pointers.unionByName(level)
    reach = 1
    while reach < len(levels):
        pointers = materialize(pointers, "manifest-pointers")
        ancestors = pointers.where((F.col("id.tree") == _TOP) | (F.col("id.level") > reach)).select(
            F.col("id").alias("met"), F.col("up").alias("next"), F.col("path").alias("further")
        )
        pointers = pointers.join(ancestors, F.col("up") == F.col("met"), "left").select(
            "id",
            F.coalesce("next", "up").alias("up"),
            F.when(F.col("met").isNull(), F.col("path")).otherwise(F.concat("path", "further")).alias("path"),
        )
        reach *= 2
    return pointers.select("id", "path")


def prove(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each row of ``docs`` as a leaf with its proof.

    Columns: ``kept`` (a struct of ``doc_id`` and the columns named in ``keep``), ``leaf``,
    ``subroot`` (its source's root), ``root`` and ``path``, from the leaf upwards an array of the
    digests ``before`` and ``after`` the node within its run. Null ids come first in their source
    and the null source comes first of all. Repeated rows are leaves of their own, an only leaf
    is its source's root, and an empty table gives no rows.
    """
    columns = ["doc_id", *keep]
    leaves = docs.select("source", "doc_id", leaf_digest().alias("leaf"), F.struct(*columns).alias("kept"))
    placed = _placed(materialize(leaves, "manifest-leaves"))
    runs = materialize(_runs(placed, "leaf", "kept"), "manifest-runs")
    ident = F.struct("tree", F.lit(1).alias("level"), "pos")
    # An only leaf is a node itself; it has no step to the run's digest.
    alone = F.col("n") == 1
    nodes = runs.select(
        "tree",
        "pos",
        F.ceil(F.col("n") / FANOUT).alias("n"),
        ident.alias("id"),
        F.when(alone, F.col("run")).otherwise(digest(F.col("run"))).alias("hash"),
    )
    within, subroots = _grow(nodes)
    subroots = materialize(subroots, "manifest-subroots")
    n_sources = subroots.count()
    top = subroots.select(
        F.lit(_TOP).alias("tree"), F.col("tree").cast("bigint").alias("pos"), F.lit(n_sources).alias("n"), "id", "hash"
    )
    across, roots = _grow(top)
    root = roots.first()
    ways = _jump(within + across) if within or across else None

    subroot = subroots.select("tree", F.col("hash").alias("subroot"))
    found = runs.join(subroot, "tree").withColumn("id", ident)
    nowhere = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    if ways is None:
        found = found.withColumn("way", nowhere)
    else:
        found = found.join(ways, "id", "left").withColumn("way", F.coalesce("path", nowhere))
    steps = F.when(alone, F.col("way")).otherwise(F.concat(F.array(_step(F.col("run"), F.col("i"))), F.col("way")))
    return found.select("subroot", "n", "run", "way", F.posexplode("members").alias("i", "member")).select(
        "member.kept",
        "member.leaf",
        "subroot",
        F.lit(root.hash if root else None).cast("string").alias("root"),
        steps.alias("path"),
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(path: Column) -> Column:
    """The digest of all digests of a proof, from the leaf's level up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
