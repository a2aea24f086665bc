"""Reports over the reconciled table: calendar series, grids, rankings and shares.

Every report first aggregates (partial aggregation before the shuffle), so the rows
that reach windows, spines and joins are bounded by the number of groups (months,
days, states, categories), not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketrecon.session import materialize

REVENUE_TYPE = "decimal(38,2)"
# Column metadata that keeps the category of a cross-tab column.
CATEGORY_KEY = "category"


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month as a date, with no zone shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def day_of(ts: Column | str) -> Column:
    """The timestamp's date part, with no zone shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def zero_revenue() -> Column:
    return F.lit(0).cast(REVENUE_TYPE)


def days_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in fractional days, exact to the microsecond."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(86400e6)


def calendar_volume(
    reconciled: DataFrame, period: str, out_col: str, ts_col: str = "order_purchase_timestamp"
) -> DataFrame:
    """Row count and paid revenue per calendar month or day, gaps filled with zeros.

    One pass: rows are totalled per period, then each period row is expanded to itself
    plus the empty periods before the next one (found with ``lead`` over the per-period
    frame, one row per period, never per order). The reconciliation is planned once,
    and no join or separate spine is needed.
    """
    bucket = month_start(ts_col) if period == "month" else day_of(ts_col)
    step = F.expr("INTERVAL 1 MONTH") if period == "month" else F.expr("INTERVAL 1 DAY")
    per_period = (
        reconciled.where(F.col(ts_col).isNotNull())
        .select(bucket.alias("period"), "total_paid")
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_paid").alias("revenue"))
    )
    following = F.lead("period").over(Window.orderBy("period"))
    last_gap = F.add_months(following, -1) if period == "month" else F.date_sub(following, 1)
    spans = per_period.withColumn("_until", F.coalesce(last_gap, F.col("period")))
    filled = spans.select(
        F.explode(F.sequence("period", "_until", step)).alias("_p"), "period", "order_count", "revenue"
    )
    own = F.col("_p") == F.col("period")
    return filled.select(
        F.col("_p").alias(out_col),
        F.when(own, F.col("order_count")).otherwise(F.lit(0)).cast("bigint").alias("order_count"),
        F.when(own, F.col("revenue")).otherwise(zero_revenue()).cast(REVENUE_TYPE).alias("revenue"),
    ).orderBy(out_col)


def monthly_volume(reconciled: DataFrame) -> DataFrame:
    """Order rows and paid revenue per purchase month, every month first to last."""
    return calendar_volume(reconciled, "month", "order_purchase_timestamp")


def daily_volume(reconciled: DataFrame) -> DataFrame:
    """Order rows and paid revenue per purchase day, every day first to last."""
    return calendar_volume(reconciled, "day", "day")


def monthly_by(reconciled: DataFrame, key: str, drop_null_key: bool) -> DataFrame:
    """Row count and revenue per (purchase month, key) pair present in the data."""
    rows = reconciled.where(F.col("order_purchase_timestamp").isNotNull())
    if drop_null_key:
        rows = rows.where(F.col(key).isNotNull())
    return (
        rows.select(month_start("order_purchase_timestamp").alias("month"), key, "total_paid")
        .groupBy("month", key)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_paid").cast(REVENUE_TYPE).alias("revenue"),
        )
    )


def monthly_state_volume(reconciled: DataFrame) -> DataFrame:
    return monthly_by(reconciled, "customer_state", drop_null_key=True)


def monthly_category_revenue(reconciled: DataFrame) -> DataFrame:
    return monthly_by(reconciled, "dominant_category", drop_null_key=False)


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous calendar month's and the relative change.

    The previous month is found by an equi-join on ``add_months(month, -1)`` rather than
    a window over the whole series, so no single task has to hold the series in order.
    """
    cur = monthly.select(F.col("order_purchase_timestamp").alias("month"), "revenue")
    prev = monthly.select(
        F.add_months("order_purchase_timestamp", 1).alias("month"),
        F.col("revenue").alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return (
        cur.join(prev, "month", "left")
        .select("month", "revenue", "prev_revenue", growth.alias("growth"))
        .orderBy("month")
    )


def running_state_revenue(monthly_state: DataFrame) -> DataFrame:
    """Cumulative revenue per state over its months (months without rows are absent)."""
    w = (
        Window.partitionBy("customer_state")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly_state.select(
        "customer_state",
        "month",
        "revenue",
        F.sum("revenue").over(w).cast(REVENUE_TYPE).alias("cumulative_revenue"),
    )


def group_revenue(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Row count and revenue per group of ``keys`` (nulls form groups of their own)."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total_paid").cast(REVENUE_TYPE).alias("revenue"),
    )


def revenue_by_city(reconciled: DataFrame) -> DataFrame:
    rows = reconciled.where(
        F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull()
    )
    return group_revenue(rows, ["customer_state", "customer_city"])


def state_revenue_share(reconciled: DataFrame) -> DataFrame:
    """Revenue per state and its share of all reconciled revenue.

    The grand total is a window over the per-state totals: that frame holds one row per
    distinct state, so the single task it runs in sees states, never orders.
    """
    per_state = group_revenue(reconciled, ["customer_state"])
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("revenue").over(whole)
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return per_state.select("customer_state", "n_rows", "revenue", share.alias("share"))


def _grid_rows(reconciled: DataFrame) -> DataFrame:
    return reconciled.where(
        F.col("customer_state").isNotNull() & F.col("dominant_category").isNotNull()
    )


def grid_cells(reconciled: DataFrame) -> DataFrame:
    """Revenue and rows per (state, category) pair that has rows: the grid's non-empty cells."""
    return (
        _grid_rows(reconciled)
        .groupBy("customer_state", "dominant_category")
        .agg(F.sum("total_paid").alias("revenue"), F.count(F.lit(1)).alias("n_rows"))
    )


def state_category_revenue(reconciled: DataFrame) -> DataFrame:
    """The full state-by-category grid in long form, zeros for empty cells."""
    return full_grid(grid_cells(reconciled))


def full_grid(cells: DataFrame) -> DataFrame:
    """Every pair of a state and a category among ``cells`` with its revenue.

    One lazy plan, with no cross join and nothing collected: revenue is summed per
    (state, category) cell; each state's cells become a map, one row per state; a window
    over those state rows unions their category lists into the sorted list of all
    categories; and each state row is exploded over that list, reading its map or zero.
    Rows that reach the window are states, never orders. Ordered by state, then category.
    """
    per_state = cells.groupBy("customer_state").agg(
        F.map_from_entries(F.collect_list(F.struct("dominant_category", "revenue"))).alias("_cells"),
        F.collect_list("dominant_category").alias("_cats"),
    )
    every_state = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    all_cats = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cats").over(every_state))))
    with_all = per_state.select("customer_state", "_cells", all_cats.alias("_all"))
    grid = with_all.select("customer_state", "_cells", F.explode("_all").alias("dominant_category"))
    return grid.select(
        "customer_state",
        "dominant_category",
        F.coalesce(F.element_at("_cells", F.col("dominant_category")), zero_revenue())
        .cast(REVENUE_TYPE)
        .alias("revenue"),
    ).orderBy("customer_state", "dominant_category")


def _column_names(categories: list[str]) -> list[str]:
    """Names for columns, unique without regard to case and distinct from ``customer_state``."""
    taken = {"customer_state"} | {c.lower() for c in categories}
    used: set[str] = {"customer_state"}
    names = []
    for category in categories:
        name, n = category, 2
        while name.lower() in used or (name != category and name.lower() in taken):
            name, n = f"{category}_{n}", n + 1
        used.add(name.lower())
        names.append(name)
    return names


def state_category_pivot(reconciled: DataFrame) -> DataFrame:
    """The cross-tab for display: one row per state, one column per category, zeros in gaps.

    A DataFrame's columns must be known when it is planned, so the category list is
    read first, from the grid's non-empty cells (at most states times categories rows,
    never orders). The cells are written out once, so the reconciliation runs once.

    Table formats compare column names without regard to case. Of categories that differ
    only in case, the first in code-point order keeps its name and the others get a number
    (``lar_kids_2``). Each column's metadata holds its category, which ``melt`` restores.
    """
    grid = materialize(grid_cells(reconciled), "cross-tab-cells")
    cats = [
        r[0]
        for r in grid.select("dominant_category").distinct().orderBy("dominant_category").collect()
    ]
    if not cats:
        return grid.select("customer_state").distinct()
    cat_array = F.array(*[F.lit(c) for c in cats])
    indexed = grid.select(
        "customer_state",
        (F.array_position(cat_array, F.col("dominant_category")) - 1).cast("int").alias("_idx"),
        "revenue",
    )
    wide = indexed.groupBy("customer_state").pivot("_idx", list(range(len(cats)))).agg(F.first("revenue"))
    return wide.select(
        "customer_state",
        *[
            F.coalesce(F.col(str(i)), zero_revenue()).cast(REVENUE_TYPE).alias(name, metadata={CATEGORY_KEY: c})
            for i, (name, c) in enumerate(zip(_column_names(cats), cats))
        ],
    ).orderBy("customer_state")


def pivot_head(grid: DataFrame, n_states: int = 10) -> DataFrame:
    """Grid rows of the first ``n_states`` states in code-point order (not by revenue)."""
    first = grid.select("customer_state").distinct().orderBy("customer_state").limit(n_states)
    return grid.join(first, "customer_state", "left_semi").orderBy(
        "customer_state", "dominant_category"
    )


def top_categories_by_state(grid: DataFrame, k: int = 3) -> DataFrame:
    """Each state's ``k`` categories with the most revenue (ties by category name)."""
    w = Window.partitionBy("customer_state").orderBy(
        F.col("revenue").desc(), F.col("dominant_category").asc()
    )
    return (
        grid.where(F.col("revenue") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("customer_state", F.col("rank").cast("int"), "dominant_category", "revenue")
    )


def delivery_days_by_state(reconciled: DataFrame) -> DataFrame:
    """Mean, least and greatest purchase-to-delivery days per state (negatives kept)."""
    rows = reconciled.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("customer_state").isNotNull()
    ).select(
        "customer_state",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("d"),
    )
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("d").alias("avg_delivery_days"),
        F.min("d").alias("min_delivery_days"),
        F.max("d").alias("max_delivery_days"),
    )


def amount_mismatch(reconciled: DataFrame) -> DataFrame:
    """Order rows whose payments differ from price plus freight, to the cent."""
    rows = reconciled.select(
        "order_id", "exported_at", "total_price", "total_freight", "total_paid"
    ).distinct()
    diff = F.col("total_paid") - (F.col("total_price") + F.col("total_freight"))
    return rows.withColumn("difference", diff.cast("decimal(30,2)")).where(F.col("difference") != 0)


def buyer_summary(reconciled: DataFrame) -> DataFrame:
    """Per person: reconciled orders, accounts, revenue, first and last purchase.

    Customer versions repeat order rows, so the distinct combinations of person, account,
    order snapshot and amount are taken first; an order's snapshots each count.
    """
    rows = (
        reconciled.where(F.col("customer_unique_id").isNotNull())
        .select(
            "customer_unique_id",
            "customer_id",
            "order_id",
            "exported_at",
            "total_paid",
            "order_purchase_timestamp",
        )
        .distinct()
    )
    return rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_accounts"),
        F.sum("total_paid").cast(REVENUE_TYPE).alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering window then runs
    over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_buyers(buyers: DataFrame, n: int = 100) -> DataFrame:
    ranked = top_n(
        buyers, [F.col("revenue").desc(), F.col("customer_unique_id").asc()], n
    )
    return ranked.select("rank", "customer_unique_id", "n_orders", "revenue")


def english_category_revenue(reconciled: DataFrame, translation: DataFrame) -> DataFrame:
    """Revenue and rows per dominant category under its English label where one exists."""
    lookup = translation.select(
        F.col("product_category_name").alias("dominant_category"),
        F.col("product_category_name_english").alias("english"),
    )
    rows = reconciled.select("dominant_category", "total_paid").join(
        lookup, "dominant_category", "left"
    )
    rows = rows.select(
        F.coalesce("english", "dominant_category").alias("category"),
        F.col("english").isNotNull().alias("translated"),
        "total_paid",
    )
    return group_revenue(rows, ["category", "translated"])


def melt(wide: DataFrame, ids: list[str], value_name: str = "value", variable_name: str = "variable") -> DataFrame:
    """Wide to long: one row per id row and non-id column, a projection with no shuffle.

    Value columns are renamed by position before unpivoting, so column names that differ
    only in case stay distinct variables. A cross-tab's columns melt to their categories.
    """
    values = [c for c in wide.columns if c not in ids]
    if not values:
        return wide.select(*ids, F.lit(None).cast("string").alias(variable_name), F.lit(None).alias(value_name))
    positional = wide.toDF(*[c if c in ids else f"_v{values.index(c)}" for c in wide.columns])
    long = positional.unpivot(ids, [f"_v{i}" for i in range(len(values))], "_var", value_name)
    names = F.array(*[F.lit(wide.schema[v].metadata.get(CATEGORY_KEY, v)) for v in values])
    idx = F.substring("_var", 3, 10).cast("int") + 1
    return long.select(*ids, F.element_at(names, idx).alias(variable_name), value_name)


def buyer_cohorts(latest: DataFrame) -> DataFrame:
    """Persons by the month of their first purchase: how many buy again in later months.

    ``latest`` holds each order once. Orders are totalled per person and month first.
    """
    monthly = (
        latest.where("customer_unique_id is not null and order_purchase_timestamp is not null")
        .groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .agg(F.count("*").alias("n_orders"), F.sum("total_paid").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("n_buyers"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    )
    # Every person of a cohort buys in its first month, so the first month has the most.
    size = F.max("n_buyers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("n_buyers") / size)
