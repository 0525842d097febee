"""One profile a customer from extracts, landed orders and the live change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, from_epoch_millis, money, total
from sparkmarts.operators.latest import latest_per_key
from sparkmarts.plans.cdc import cdc_current_state

KEY = ["customer_id"]


def all_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Landed orders (one row each) together with the change log's live ones.
    The log decides about every order it knows, deleted ones included; such an
    order's time is that of its first event."""
    seen = events.groupBy("order_id").agg(F.min("ts_ms").alias("_first"))
    live = cdc_current_state(events, drop_deletes=True).join(seen, "order_id").select(
        "order_id",
        "customer_id",
        from_epoch_millis("_first").alias("order_date"),
        F.col("current_status").alias("status"),
        money("total_amount").alias("total_amount"),
    )
    return orders.join(seen, "order_id", "left_anti").select(*live.columns).unionByName(live)


def customer_360(orders: DataFrame, events: DataFrame, extracts: DataFrame) -> DataFrame:
    """A row for each customer with details or an order: the details of the
    latest extract that holds the customer, and figures over all orders.

    Orders are summed up by customer before they meet the details, so a
    customer with very many orders is one row in the join.
    """
    details = latest_per_key(extracts.select(*KEY, "customer_name", "email", "country", "extracted_at"), KEY, ["extracted_at"])
    figures = all_orders(orders, events).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"),
        F.sum(completed_only("total_amount")).alias("lifetime_spend"),
        F.max("order_date").alias("most_recent_order_date"),
    )
    rows = details.join(figures, KEY, "full_outer")
    return rows.select(
        *KEY,
        "customer_name",
        F.lower("email").alias("email"),
        "country",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("pending_orders", F.lit(0)).alias("pending_orders"),
        total(F.coalesce("lifetime_spend", F.lit(0))).alias("lifetime_spend"),
        "most_recent_order_date",
    )
