"""Data-quality figures: duplicates, key violations, dangling references, rejected rows
and per-column null audits.

Each figure is computed by aggregating first and joining second: child rows are
counted per key before they meet the parent's distinct keys, so a key that holds a
large share of the rows becomes one row before any join shuffles it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.errors import DuplicateKeyError
from marketrecon.functions.text import NULL_TOKENS
from marketrecon.operators.cleaning import row_multiplicity
from marketrecon.operators.loaders import ALLOWED_STATUSES, CLEANERS, with_allowed_status
from marketrecon.sources.exports import ORDER_EXPORT, ExportSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


#: Column of the counted exports: how often a typed row was exported.
COPIES = "_copies"


def counted_exports(raws: dict[str, DataFrame], specs: tuple[ExportSpec, ...]) -> dict[str, DataFrame]:
    """The exports as cleaned, orders of every status included, each row with its number of copies."""
    return {spec.name: CLEANERS[spec.name](raws[spec.name], COPIES) for spec in specs}


def loaded_rows(counted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What the loaders give for counted exports."""
    loaded = {name: df.drop(COPIES) for name, df in counted.items()}
    return loaded | {ORDER_EXPORT.name: with_allowed_status(loaded[ORDER_EXPORT.name])}


def duplicate_counts(counted: dict[str, DataFrame]) -> DataFrame:
    """One row per export: rows read, and exact copies the loader's dedup removes (after typing)."""
    return union_all(
        [
            df.agg(
                F.lit(name).alias("source"),
                F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
            )
            for name, df in counted.items()
        ]
    )


def key_violations_of(df: DataFrame, source: str, key: str | list[str]) -> DataFrame:
    """Key values that are null or held by more than one row, with rows and distinct rows.

    Two aggregations: distinct full rows per key first, then keys; both combine map-side,
    so a key held by a third of the rows never reaches one reducer as raw rows. For a
    key of several columns, ``key_value`` joins their text with ``|`` and the key counts
    as null when any part is.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per_row = row_multiplicity(df)
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    value = (
        F.col(keys[0]).cast("string")
        if len(keys) == 1
        else F.when(~any_null, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    )
    return per_key.where(any_null | (F.col("n_rows") > 1)).select(
        F.lit(source).alias("source"),
        value.alias("key_value"),
        "n_rows",
        "n_distinct",
    )


def raise_on_key_violations(violations: DataFrame, keys: dict[str, str]) -> None:
    """Strict mode: fail naming a source with violations, its key column and their count.

    ``keys`` maps each source name to its key column. Only per-source counts reach the
    driver.
    """
    counts = violations.groupBy("source").agg(F.count(F.lit(1)).alias("n")).orderBy("source").collect()
    for row in counts:
        raise DuplicateKeyError(row["source"], keys.get(row["source"], ""), int(row["n"]))


def unmatched_link(link: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows, null keys, rows whose key matches no parent, and distinct such keys."""
    per_key = child.groupBy(F.col(child_key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias("k")).where(F.col("k").isNotNull()).distinct()
    flagged = per_key.join(parents.withColumn("matched", F.lit(True)), "k", "left")
    orphan = F.col("k").isNotNull() & F.col("matched").isNull()
    return flagged.agg(
        F.lit(link).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(orphan).cast("bigint").alias("unmatched_keys"),
    )


def _keyed_counts(df: DataFrame, source: str, key: Column, reason: str, weight: Column | None = None) -> DataFrame:
    w = F.lit(1) if weight is None else weight
    return df.groupBy(key.alias("record_key")).agg(F.sum(w).cast("bigint").alias("n_rows")).select(
        F.lit(source).alias("source"), "record_key", F.lit(reason).alias("reason"), "n_rows"
    )


def duplicate_rejections(counted: DataFrame, source: str, key: str) -> DataFrame:
    """Extra copies the dedup step removes, per trimmed key."""
    return _keyed_counts(counted.where(F.col(COPIES) > 1), source, F.col(key), "duplicate", F.col(COPIES) - 1)


def status_rejections(cleaned_orders: DataFrame, source: str) -> DataFrame:
    """Cleaned order rows whose status is null or not allowed."""
    status = F.col("order_status")
    bad = cleaned_orders.where(status.isNull() | ~status.isin(*ALLOWED_STATUSES))
    return _keyed_counts(bad, source, F.col("order_id"), "bad_status")


def orphan_rejections(child: DataFrame, source: str, orders: DataFrame) -> DataFrame:
    """Child rows whose order_id is null or names no loaded order."""
    per_key = child.groupBy(F.col("order_id").alias("record_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    known = orders.select(F.col("order_id").alias("record_key")).where(F.col("record_key").isNotNull()).distinct()
    orphans = per_key.join(known, "record_key", "left_anti")
    return orphans.select(
        F.lit(source).alias("source"), "record_key", F.lit("orphan_child").alias("reason"),
        F.col("n_rows").cast("bigint"),
    )


def missing_child_rejections(annotated: DataFrame, source: str) -> DataFrame:
    """Loaded order rows lacking line items, and those lacking payments (both may apply)."""
    no_items = annotated.where(F.col("total_price").isNull())
    no_pay = annotated.where(F.col("total_paid").isNull())
    return _keyed_counts(no_items, source, F.col("order_id"), "no_items").unionByName(
        _keyed_counts(no_pay, source, F.col("order_id"), "no_payment")
    )


def _is_missing_raw(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.col(c).isNull() | F.col(c).isin(*NULL_TOKENS)
    return F.col(c).isNull()


def column_nulls(df: DataFrame, source: str, raw: bool) -> DataFrame:
    """(source, column_name, rows, nulls) for every column, from one aggregate pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        missing = _is_missing_raw(f.name, f.dataType) if raw else F.col(f.name).isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("nulls"))
                for i, f in enumerate(fields)
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("c")).select(
        F.lit(source).alias("source"), "c.column_name", "rows", F.col("c.nulls").cast("bigint").alias("nulls")
    )


def cleaning_audit_of(raw: DataFrame, loaded: DataFrame, source: str) -> DataFrame:
    before = column_nulls(raw, source, raw=True).select(
        "source", "column_name", F.col("rows").alias("rows_before"), F.col("nulls").alias("nulls_before")
    )
    after = column_nulls(loaded, source, raw=False).select(
        "source", "column_name", F.col("rows").alias("rows_after"), F.col("nulls").alias("nulls_after")
    )
    share = F.when(
        F.col("nulls_before") != 0,
        (F.col("nulls_before") - F.col("nulls_after")).cast("double") / F.col("nulls_before").cast("double"),
    )
    return before.join(after, ["source", "column_name"], "left").select(
        "source",
        "column_name",
        F.col("rows_before").cast("bigint"),
        F.col("rows_after").cast("bigint"),
        F.col("nulls_before").cast("bigint"),
        F.col("nulls_after").cast("bigint"),
        share.alias("nulls_fixed_share"),
    )
