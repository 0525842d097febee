"""Business reports over the customer dimension and the daily fact.

Every report is a DataFrame; ratios against a total or a maximum use a
scalar subquery, evaluated once and broadcast as a value, so no report funnels
its input rows through one task.  With adaptive execution the subquery and
the main query share their query stages: the fact under a share report is
computed once (a share report runs no more tasks than the per-category
totals it is built on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import bar_length, ratio_or_zero, total
from sparkmarts.operators.topk import top_n

CATEGORY_BAR_WIDTH = 25
TREND_BAR_WIDTH = 20


def kpi_summary(dim: DataFrame) -> DataFrame:
    """One row: customers (dimension rows), completed revenue, orders and the
    mean lifetime spend over all customers (zero spenders included).  All
    zero on an empty dimension."""
    n = F.count(F.lit(1))
    spend = F.sum("lifetime_spend")
    return dim.agg(
        n.alias("total_customers"),
        total(F.coalesce(spend, F.lit(0))).alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.try_divide(spend.cast("double"), n.cast("double")), F.lit(0.0)).alias(
            "avg_customer_ltv"
        ),
    )


def active_days(fct: DataFrame) -> DataFrame:
    """Number of distinct days with sales."""
    return fct.agg(F.count_distinct("order_day").alias("active_days"))


def category_performance(fct: DataFrame) -> DataFrame:
    """Per category over all days: orders, units, net and gross revenue.  An
    order has one day, so summing daily distinct counts is exact here."""
    return fct.groupBy("category").agg(
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum("items_sold").cast("bigint").alias("units_sold"),
        total(F.sum("net_revenue")).alias("net_revenue"),
        total(F.sum("gross_revenue")).alias("gross_revenue"),
    )


def category_share(perf: DataFrame) -> DataFrame:
    """Each category's percentage of total net revenue (0 unless the total is
    positive), its ratio to the best category (0 unless that is positive) and
    a bar of ``CATEGORY_BAR_WIDTH`` cells."""
    grand = perf.select(F.sum("net_revenue")).scalar()
    top = perf.select(F.max("net_revenue")).scalar()
    ratio = ratio_or_zero(F.col("net_revenue"), top)
    return perf.select(
        "category",
        "net_revenue",
        ratio_or_zero(F.col("net_revenue") * F.lit(100), grand).alias("pct_of_total"),
        ratio.alias("ratio_to_top"),
        bar_length(ratio, CATEGORY_BAR_WIDTH).alias("bar_length"),
    )


def daily_totals(fct: DataFrame) -> DataFrame:
    """Per day: summed category order counts (an order spanning two
    categories counts twice) and completed revenue."""
    return fct.groupBy("order_day").agg(
        F.sum("total_orders").cast("bigint").alias("daily_orders"),
        total(F.sum("net_revenue")).alias("daily_revenue"),
    )


def daily_trend(fct: DataFrame, days: int = 6) -> DataFrame:
    """The latest ``days`` days that have sales (a top-k on the day)."""
    return daily_totals(fct).orderBy(F.desc("order_day")).limit(days)


def daily_trend_vs_peak(trend: DataFrame) -> DataFrame:
    """Each shown day's revenue relative to the best of the shown days (0
    unless the peak is positive), with a bar of ``TREND_BAR_WIDTH`` cells."""
    peak = F.max("daily_revenue").over(Window.partitionBy(F.lit(1)))  # a few rows only
    ratio = ratio_or_zero(F.col("daily_revenue"), peak)
    return trend.select(
        "order_day",
        "daily_orders",
        "daily_revenue",
        ratio.alias("ratio_to_peak"),
        bar_length(ratio, TREND_BAR_WIDTH).alias("bar_length"),
    )


def customer_ranking() -> list:
    """Highest spend first; customer id, email and country break ties."""
    return [
        F.desc_nulls_last("lifetime_spend"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("email"),
        F.asc_nulls_last("country"),
    ]


def top_customers(dim: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` customers with the highest completed spend, ranked."""
    ranked = top_n(dim, limit, customer_ranking())
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "country",
        "total_orders",
        "lifetime_spend",
        "first_order_date",
        "most_recent_order_date",
    )


def top_customers_brief(dim: DataFrame, limit: int = 5) -> DataFrame:
    """``top_customers`` without the order dates."""
    return top_customers(dim, limit).drop("first_order_date", "most_recent_order_date")


def recent_category_sales(fct: DataFrame, limit: int = 6) -> DataFrame:
    """The latest day-and-category rows, best net revenue first within a day."""
    order = [F.desc("order_day"), F.desc_nulls_last("net_revenue"), F.asc_nulls_last("category")]
    ranked = top_n(fct, limit, order)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "order_day",
        "category",
        "total_orders",
        "items_sold",
        "net_revenue",
    )
