"""Customer cohorts: who comes back how many months after their first order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, total


def _months_between(first: str, last: str) -> Column:
    """Calendar months from one first-of-month date to another."""
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """A row for each cohort (customers by month of their first order) and each
    month from then to the latest order of all, months without activity
    included.  ``orders`` has one row an order; every status counts as activity,
    and completed orders make the revenue.

    Orders are first summed up by customer and month, so a customer with very
    many orders enters the window that finds the cohort with one row a month.
    """
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum(completed_only("total_amount")).alias("_revenue")
    )
    monthly = monthly.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    active = monthly.groupBy("cohort_month", _months_between("cohort_month", "order_month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").alias("_revenue"), F.max("order_month").alias("_latest")
    )
    # From here on there is at most one row for each pair of months.
    latest = active.select(F.max("_latest")).scalar()
    cohorts = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"), latest.alias("_last"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), _months_between("cohort_month", "_last"))))
    rows = grid.join(active, ["cohort_month", "months_since"], "left")
    customers = F.coalesce("active_customers", F.lit(0))
    return rows.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        customers.alias("active_customers"),
        (customers.cast("double") * 100 / F.col("cohort_size")).alias("retention_pct"),
        total(F.coalesce("_revenue", F.lit(0))).alias("net_sales_revenue"),
    )
