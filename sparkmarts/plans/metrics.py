"""Order metrics sliced by day, month, status or customer, within windows,
and gap-filled over a calendar spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.measures import metrics_by, order_measures
from sparkmarts.functions.scalars import ts_literal
from sparkmarts.operators.spine import fill_time_gaps, time_spine

GRAINS = ("day", "week", "month", "quarter", "year")


def measures_total(orders: DataFrame) -> DataFrame:
    """The three declared measures over all orders, one row."""
    return orders.agg(*order_measures())


def average_order_value(orders: DataFrame) -> DataFrame:
    """total_orders, net_sales_revenue and their ratio over all orders."""
    return metrics_by(orders)


def period_start(ts_col: str, grain: str):
    """The first day of the ``grain`` period holding ``ts_col`` (a date)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    day = F.to_date(ts_col)
    return day if grain == "day" else F.trunc(day, grain)


def in_window(orders: DataFrame, start: str | None, end: str | None, ts_col: str = "order_date") -> DataFrame:
    """Rows with ``start <= ts < end`` (either bound may be open)."""
    if start is not None:
        orders = orders.where(F.col(ts_col) >= ts_literal(start))
    if end is not None:
        orders = orders.where(F.col(ts_col) < ts_literal(end))
    return orders


def metrics_over_time(
    orders: DataFrame,
    grain: str = "day",
    start: str | None = None,
    end: str | None = None,
    period_col: str = "metric_day",
) -> DataFrame:
    """Metrics per ``grain`` period of order_date within ``[start, end)``;
    periods without orders are absent."""
    return metrics_by(in_window(orders, start, end), period_start("order_date", grain).alias(period_col))


def metrics_by_dimension(orders: DataFrame, *dims: str) -> DataFrame:
    """Metrics per value of one or more dimensions (status, customer_id,
    order_id); values compare exactly and NULL is its own group."""
    return metrics_by(orders, *dims)


def metrics_sliced(
    orders: DataFrame,
    dims: list[str] | None = None,
    grain: str | None = None,
    start: str | None = None,
    end: str | None = None,
    period_col: str = "metric_period",
) -> DataFrame:
    """The metrics sliced by any dimensions (status, customer_id, order_id)
    and, optionally, by a time grain of order_date, within ``[start, end)``."""
    by = [F.col(d) for d in (dims or [])]
    if grain is not None:
        by.insert(0, period_start("order_date", grain).alias(period_col))
    return metrics_by(in_window(orders, start, end), *by)


def daily_metrics_filled(
    spark: SparkSession, orders: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Daily metrics for every day of ``[start, end)``: empty days have 0
    orders, 0.00 revenue and a NULL average.  Orders are filtered to the
    period before aggregating, so the join meets one row per day."""
    daily = metrics_over_time(orders, "day", f"{start} 00:00:00", f"{end} 00:00:00")
    spine = time_spine(spark, start, end)
    return fill_time_gaps(
        daily, spine, "metric_day", {"total_orders": 0, "net_sales_revenue": 0}
    )
