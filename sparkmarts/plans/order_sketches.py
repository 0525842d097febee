"""Distinct orders of any days and categories from stored sketches.

One sketch of the order ids is kept for each order day and category.  Sketches
merge: the distinct orders of a range of days or of several categories are
estimated from their stored sketches, without reading an order line again.  An
order that falls on several of the days or categories counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import date_literal
from sparkmarts.sources.partitioned import PART, PartitionedTable

KEY = ["order_day", "category"]


def sketch_table(spark: SparkSession, table: str, location_root: str) -> PartitionedTable:
    """The sketch table ``table``, one partition a calendar month."""
    return PartitionedTable(spark, table, location_root, F.date_format("order_day", "yyyy-MM"), KEY, keys_move=False)


def add_sketches(spark: SparkSession, table: str, sketches: DataFrame, location_root: str) -> PartitionedTable:
    """Stores the sketches of a batch of orders, or merges them into the stored
    ones of the same day and category; adding a batch twice changes no answer."""
    store = sketch_table(spark, table, location_root)
    if not store.exists():
        store.replace(sketches)
        return store

    def merged(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return stored.unionByName(batch).groupBy(*KEY).agg(F.hll_union_agg("order_sketch").alias("order_sketch"))

    store.merge(sketches, merged)
    return store


def estimated_orders() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).cast("bigint").alias("approx_orders")


def orders_between(
    store: PartitionedTable, start: str, end: str, categories: Sequence[str | None] | None = None
) -> DataFrame:
    """One row: the estimated distinct orders from day ``start`` up to and
    without ``end``, in the given categories (None stands for the NULL
    category) or in all.  Only the months of the range are read; without any
    orders there the estimate is 0."""
    rows = store.read_partitioned().where((F.col(PART) >= start[:7]) & (F.col(PART) <= end[:7]))
    rows = rows.where((F.col("order_day") >= date_literal(start)) & (F.col("order_day") < date_literal(end)))
    if categories is not None:
        wanted = F.col("category").isin([c for c in categories if c is not None])
        rows = rows.where(F.coalesce(wanted, F.lit(None in categories)))
    return rows.agg(F.coalesce(estimated_orders(), F.lit(0)).alias("approx_orders"))


def orders_by_month(sketches: DataFrame) -> DataFrame:
    """Estimated distinct orders of each calendar month: a row for each of its
    categories and one over all of them (``all_categories``, category NULL)."""
    months = sketches.withColumn("order_month", F.trunc("order_day", "month"))
    total = F.grouping("category") == 1
    sets = [[F.col("order_month"), F.col("category")], [F.col("order_month")]]
    grouped = months.groupingSets(sets, "order_month", "category").agg(total.alias("all_categories"), estimated_orders())
    return grouped.select("order_month", "all_categories", "category", "approx_orders")
