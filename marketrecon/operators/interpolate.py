"""Linear interpolation of missing values over row position within groups.

Within each group, rows are numbered 1, 2, ... in a total order. A missing value at
position k between known values v_i (position i) and v_j (position j) becomes
v_i + (v_j - v_i)(k - i)/(j - i); missing values before the first known one stay
missing, and those after the last known one take that last value.

A group is never sorted whole in one task. The rows are range-partitioned on
(group, order), so a large group is split into contiguous slices across tasks; the
slice assignment is written out as a table so every later step sees the same
slices. Each slice then finds its rows' positions and nearest known values locally,
and a per-slice summary (one row per slice, so tiny) carries positions and the known
values at slice edges across slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.session import materialize


def _known(pos: Column, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(pos.alias("p"), value.alias("v")))


def interpolate_linear(
    df: DataFrame,
    value: str,
    group: str,
    order: list[str],
    n_slices: int | None = None,
) -> DataFrame:
    """``df`` with ``value`` (as double) filled by linear interpolation within ``group``.

    ``order`` must give a total order within each group for positions to be
    well-defined; other columns are appended as final tie-breakers.
    """
    spark = df.sparkSession
    tie = [c for c in df.columns if c not in (group, *order)]
    keys = [group, *order, *tie]
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.withColumn("_v", F.col(value).cast("double"))
        .repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_slice", F.spark_partition_id())
    )
    sliced = materialize(sliced, "interpolation-slices")
    in_slice = Window.partitionBy(group, "_slice").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    before = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_slice.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = sliced.withColumn("_lp", F.row_number().over(in_slice))
    known = _known(F.col("_lp"), F.col("_v"))
    local = local.withColumns(
        {
            "_prev": F.last(known, ignorenulls=True).over(before),
            "_next": F.first(known, ignorenulls=True).over(after),
        }
    )

    per_slice = local.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(known).alias("_first_known"),
        F.max(known).alias("_last_known"),
    )
    across = Window.partitionBy(group).orderBy("_slice")
    summary = per_slice.select(
        group,
        "_slice",
        (F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias(
            "_offset"
        ),
        "_n",
        "_first_known",
        "_last_known",
    )
    # Global position of a slice's known edge values: slice offset plus local position.
    summary = summary.withColumns(
        {
            "_first_g": F.when(
                F.col("_first_known").isNotNull(),
                F.struct((F.col("_offset") + F.col("_first_known.p")).alias("p"), F.col("_first_known.v").alias("v")),
            ),
            "_last_g": F.when(
                F.col("_last_known").isNotNull(),
                F.struct((F.col("_offset") + F.col("_last_known.p")).alias("p"), F.col("_last_known.v").alias("v")),
            ),
        }
    )
    summary = summary.select(
        group,
        "_slice",
        "_offset",
        F.last("_last_g", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_g"),
        F.first("_first_g", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_next_g"),
    )

    joined = local.join(summary, [group, "_slice"], "left")
    pos = F.col("_offset") + F.col("_lp")
    prev_p = F.coalesce(F.col("_offset") + F.col("_prev.p"), F.col("_prev_g.p"))
    prev_v = F.coalesce(F.col("_prev.v"), F.col("_prev_g.v"))
    next_p = F.coalesce(F.col("_offset") + F.col("_next.p"), F.col("_next_g.p"))
    next_v = F.coalesce(F.col("_next.v"), F.col("_next_g.v"))
    filled = (
        F.when(F.col("_v").isNotNull(), F.col("_v"))
        .when(prev_p.isNull(), F.lit(None).cast("double"))
        .when(next_p.isNull(), prev_v)
        .otherwise(prev_v + (next_v - prev_v) * (pos - prev_p).cast("double") / (next_p - prev_p).cast("double"))
    )
    return joined.select(*[filled.alias(c) if c == value else F.col(c) for c in df.columns])
