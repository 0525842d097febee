"""The customer dimension, the daily sales fact and line-level order sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, completed_or_zero, total
from sparkmarts.operators.tasks import task_count

# Default precision of the distinct-order sketch: 2^14 registers, a relative
# standard error near 0.8%, and exact counts for small sets.
SKETCH_LG_K = 14
# Order lines that one task joins and groups.
LINES_PER_TASK = 500_000


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per staged customer row, with order count (every status),
    completed spend, and first and latest order time.

    Orders are aggregated per customer before the join, with map-side partial
    combine, so a hot customer (a guest account) is pre-reduced in every task;
    the join then meets one stats row per customer.  Customers without orders
    get 0, 0.00 and NULL dates; orders of unknown customers are ignored.
    """
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(completed_only("total_amount")).alias("_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
    )
    joined = customers.join(stats, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        F.col("created_at").alias("registered_at"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        total(F.coalesce("_spend", F.lit(0))).alias("lifetime_spend"),
        "first_order_date",
        "most_recent_order_date",
    )


def order_line_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every staged order row paired with every staged line of its order_id
    (repeats multiply; orders without lines and orphan lines drop out).

    Lines are dealt into tasks of about ``LINES_PER_TASK``, at least
    ``spark.sql.shuffle.partitions`` of them, so that a task's sort and groups
    take the same memory however many lines there are.  A given number also keeps
    adaptive execution from merging tasks by their compressed size."""
    tasks = task_count(items, LINES_PER_TASK)
    lines = items.select("order_id", "category", "quantity", "subtotal").repartition(tasks, "order_id")
    return orders.select("order_id", "order_date", "status").join(lines, "order_id")


def _daily_category(pairs: DataFrame, orders_col):
    return pairs.groupBy(F.to_date("order_date").alias("order_day"), "category").agg(
        orders_col.alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
        total(F.round(F.sum("subtotal"), 2)).alias("gross_revenue"),
        total(F.round(F.sum(completed_or_zero("subtotal")), 2)).alias("net_revenue"),
    )


def fct_daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order day and category: distinct orders, units, gross revenue and
    completed (net) revenue, revenues rounded to 2 places.

    The join shuffles both sides on order_id; the distinct count then groups
    by (order_id, day, category), which that partitioning already satisfies,
    so only the small per-(day, category) partial results shuffle again.
    """
    return _daily_category(order_line_pairs(orders, items), F.count_distinct("order_id"))


def fct_storage_order(fct: DataFrame) -> DataFrame:
    """The fact as it is written: newest day first, then category, within
    each file (a local sort, no shuffle), so files carry tight day ranges and
    date filters on the stored table skip most of them."""
    return fct.sortWithinPartitions(F.desc("order_day"), F.asc_nulls_last("category"))


def approx_daily_category_orders(
    orders: DataFrame, items: DataFrame, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """``fct_daily_sales`` with the distinct order count estimated by an HLL
    sketch (exact for small sets, about 0.8% error at the default size).
    Sums stay exact.  The sketch aggregates without keeping order ids per
    group, which matters when one day and category holds a great many orders.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k))
    return _daily_category(order_line_pairs(orders, items), est)


def daily_category_sketches(orders: DataFrame, items: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable distinct-order sketch per (order_day, category).  Stored
    once, such sketches answer distinct counts over any range of days by a
    union instead of a rescan."""
    pairs = order_line_pairs(orders, items)
    return pairs.groupBy(F.to_date("order_date").alias("order_day"), "category").agg(
        F.hll_sketch_agg("order_id", lg_k).alias("order_sketch")
    )


def approx_category_orders(orders: DataFrame, items: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct orders per category over the whole history, as the
    union of the per-day sketches."""
    sketches = daily_category_sketches(orders, items, lg_k)
    return sketches.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).cast("bigint").alias("approx_orders")
    )


def _distinct_lines(items: DataFrame, *cols: str) -> DataFrame:
    """Lines with exact repeats collapsed to one row per order_item_id.

    Collapsing shuffles on (order_id, order_item_id) after a map-side partial
    pass, so even an order with a huge number of lines spreads over many
    tasks; the per-order sums that follow combine map-side again and shuffle
    only one partial row per order and task."""
    keep = ["order_id", "order_item_id", *cols]
    return items.select(*keep).groupBy("order_id", "order_item_id").agg(*[F.first(c).alias(c) for c in cols])


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: distinct lines and the sum of round(unit_price * quantity,
    2) over them, in decimal (half away from zero).  Stored subtotals are not
    used."""
    lines = _distinct_lines(items, "unit_price", "quantity")
    line_value = F.round(F.col("unit_price") * F.col("quantity").cast("decimal(20,0)"), 2)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        total(F.sum(line_value)).alias("computed_total"),
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, total_amount) pairs whose amount differs from the
    sum of the order's distinct line subtotals (NULL subtotals as 0, no lines
    as 0.00).  Orphan lines are ignored.  Both sides are reduced to at most a
    few rows per order before they meet in the join."""
    lines = _distinct_lines(items, "subtotal")
    line_totals = lines.groupBy("order_id").agg(
        total(F.sum(F.coalesce("subtotal", F.lit(0)))).alias("line_total")
    )
    stated = (
        orders.where(F.col("total_amount").isNotNull())
        .select("order_id", "total_amount")
        .distinct()
    )
    joined = stated.join(line_totals, "order_id", "left").withColumn(
        "line_total", total(F.coalesce("line_total", F.lit(0)))
    )
    return joined.where(F.col("total_amount") != F.col("line_total")).select(
        "order_id",
        "total_amount",
        "line_total",
        total(F.col("total_amount") - F.col("line_total")).alias("difference"),
    )


def category_gross_revenue(items: DataFrame) -> DataFrame:
    """Rounded sum of line subtotals per category, straight from the lines
    (NULL when a category's subtotals are all NULL)."""
    return items.groupBy("category").agg(total(F.round(F.sum("subtotal"), 2)).alias("gross_revenue"))
