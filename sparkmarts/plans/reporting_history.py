"""Sales of past months as they were known at each later month start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, date_literal, total

ORDER = ["order_id"]


def _next_month(day: Column) -> Column:
    return F.add_months(F.trunc(day, "month"), 1)


def sales_as_reported(landings: DataFrame, last_report: str) -> DataFrame:
    """A row for each order month and each first of a later month up to
    ``last_report``: orders and completed revenue as known then, and how the
    revenue changed since the report before.

    ``landings`` are staged orders with ``landed_at``.  A landing is known from
    the next month start on, until the order lands again.  So each one adds to a
    report and takes away from a later one, and running totals of these few sums
    give every report; no report reads the orders again.
    """
    again = F.lead("landed_at").over(Window.partitionBy(*ORDER).orderBy("landed_at"))
    rows = landings.dropDuplicates([*ORDER, "landed_at"]).withColumn("_again", again)
    month = F.trunc("order_date", "month")
    revenue = F.coalesce(completed_only("total_amount"), F.lit(0))
    known = F.struct(_next_month(F.col("landed_at")).alias("on"), F.lit(1).alias("orders"), revenue.alias("revenue"))
    replaced = F.struct(_next_month(F.col("_again")).alias("on"), F.lit(-1).alias("orders"), (-revenue).alias("revenue"))
    steps = rows.select(month.alias("order_month"), F.explode(F.array(known, replaced)).alias("_step")).where("_step.on IS NOT NULL")
    first = F.greatest("_step.on", _next_month(F.col("order_month")))
    steps = steps.groupBy("order_month", first.alias("reported_on")).agg(
        F.sum("_step.orders").alias("_orders"), F.sum("_step.revenue").alias("_revenue")
    )
    # From here on there is at most one row for each pair of months.
    reports = steps.select("order_month").distinct().where(_next_month(F.col("order_month")) <= date_literal(last_report))
    dates = F.sequence(_next_month(F.col("order_month")), date_literal(last_report), F.expr("INTERVAL 1 MONTH"))
    reports = reports.withColumn("reported_on", F.explode(dates)).join(steps, ["order_month", "reported_on"], "left")
    so_far = Window.partitionBy("order_month").orderBy("reported_on")
    net = total(F.coalesce(F.sum("_revenue").over(so_far), F.lit(0)))
    reports = reports.select(
        "order_month", "reported_on", F.coalesce(F.sum("_orders").over(so_far), F.lit(0)).alias("total_orders"), net.alias("net_sales_revenue")
    )
    change = F.col("net_sales_revenue") - F.lag("net_sales_revenue").over(so_far)
    return reports.withColumn("revenue_change", total(change))
