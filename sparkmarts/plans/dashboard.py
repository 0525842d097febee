"""The sales dashboard: all panels of one run, read from the published marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import date_label, text_label
from sparkmarts.plans import reports

# Columns of a dashboard line; those that a panel doesn't fill are NULL.
LINE = {
    "panel": "string",
    "position": "int",
    "label": "string",
    "customer_id": "bigint",
    "country": "string",
    "orders": "bigint",
    "units_sold": "bigint",
    "amount": "double",
    "pct_of_total": "double",
    "bar_length": "bigint",
    "first_order": "string",
    "latest_order": "string",
}


def _lines(rows: DataFrame, panel: str, position: Column, **columns: Column | str) -> DataFrame:
    given = {"panel": F.lit(panel), "position": position} | columns
    filled = {name: given.get(name, F.lit(None)) for name in LINE}
    return rows.select(*[(F.col(c) if isinstance(c, str) else c).cast(LINE[name]).alias(name) for name, c in filled.items()])


def _place(*order: Column) -> Column:
    """Place in a panel; only a panel's few rows are ordered by one task."""
    return F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))


def headline_lines(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """The headline numbers, one line each."""
    numbers = reports.kpi_summary(dim).withColumn("active_days", reports.active_days(fct).scalar())
    names = ["total_customers", "total_revenue", "total_orders", "avg_customer_ltv", "active_days"]
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value")) for n in names])
    rows = numbers.select(F.posexplode(pairs).alias("at", "number"))
    return _lines(rows, "kpi", F.col("at") + 1, label="number.name", amount="number.value")


def category_lines(fct: DataFrame) -> DataFrame:
    """Categories by completed revenue, with their share of it."""
    totals = reports.category_performance(fct)
    share = reports.category_share(totals).select(F.col("category").alias("_category"), "pct_of_total", "bar_length")
    rows = totals.join(share, F.col("category").eqNullSafe(F.col("_category")))
    return _lines(
        rows, "categories", _place(F.desc_nulls_last("net_revenue"), F.asc_nulls_last("category")),
        label="category", orders="orders", units_sold="units_sold", amount="net_revenue",
        pct_of_total="pct_of_total", bar_length="bar_length",
    )


def customer_lines(dim: DataFrame, limit: int) -> DataFrame:
    """The customers with the highest completed spend."""
    return _lines(
        reports.top_customers(dim, limit), "top_customers", F.col("rank"),
        label="customer_name", customer_id="customer_id", country=text_label("country"), orders="total_orders",
        amount="lifetime_spend", first_order=date_label("first_order_date"), latest_order=date_label("most_recent_order_date"),
    )


def trend_lines(fct: DataFrame, days: int) -> DataFrame:
    """The latest days with sales, newest first."""
    return _lines(
        reports.daily_trend_vs_peak(reports.daily_trend(fct, days)), "trend", _place(F.desc("order_day")),
        label=date_label("order_day"), orders="daily_orders", amount="daily_revenue", bar_length="bar_length",
    )


def sales_dashboard(dim: DataFrame, fct: DataFrame, customers: int = 5, days: int = 6) -> DataFrame:
    """One row for each line of the dashboard; ``position`` counts from 1 in
    each panel (kpi, categories, top_customers, trend)."""
    panels = [headline_lines(dim, fct), category_lines(fct), customer_lines(dim, customers), trend_lines(fct, days)]
    return reduce(DataFrame.unionByName, panels)
