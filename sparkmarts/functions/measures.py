"""The declared order measures and metrics as named aggregate columns.

Measures are aggregate expressions over staged order rows; metrics are
expressions over the aggregated measures.  Grouping is left to the caller, so
the same definitions serve a one-row total, a daily series, a slice by status
or customer, and a monthly window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, safe_ratio, total


def order_count() -> Column:
    """Number of staged order rows (repeats and re-landings count)."""
    return F.count(F.lit(1))


def gross_amount(amount: str = "total_amount") -> Column:
    """Sum of amounts over every status; NULL amounts are skipped."""
    return total(F.sum(amount))


def completed_amount(amount: str = "total_amount", status: str = "status") -> Column:
    """Sum of amounts of completed rows; 0.00 when there is none."""
    return total(F.coalesce(F.sum(completed_only(amount, status)), F.lit(0)))


def order_measures() -> list[Column]:
    """All three declared measures with their declared names."""
    return [
        order_count().alias("order_count"),
        gross_amount().alias("order_gross_amount"),
        completed_amount().alias("order_completed_amount"),
    ]


def simple_metrics() -> list[Column]:
    """The two simple metrics: order count and completed (net) revenue."""
    return [
        order_count().alias("total_orders"),
        completed_amount().alias("net_sales_revenue"),
    ]


def with_average_order_value(measured: DataFrame) -> DataFrame:
    """Adds the ratio metric after aggregation: net revenue over all orders,
    NULL when there are no orders.  Cancelled and returned orders count in the
    denominator only."""
    return measured.withColumn(
        "average_order_value", safe_ratio("net_sales_revenue", "total_orders")
    )


def metrics_by(orders: DataFrame, *by: Column | str) -> DataFrame:
    """total_orders, net_sales_revenue and average_order_value per group.

    Built as one hash aggregate with map-side partial combine, so a hot group
    (for example one guest customer) is pre-reduced in every task before the
    shuffle."""
    grouped = orders.groupBy(*by) if by else orders.groupBy()
    return with_average_order_value(grouped.agg(*simple_metrics()))
