"""How recently, how often and for how much each customer bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import is_completed, total
from sparkmarts.operators.scores import quantile_scores

SCORES = {"last_order_date": "recency_score", "completed_orders": "frequency_score", "lifetime_spend": "spend_score"}
BEST_SCORE = 5


def buying_customers(orders: DataFrame) -> DataFrame:
    """Latest order time, number and value of each customer's completed orders.
    ``orders`` has one row an order; customers without a completed one are left out."""
    return orders.where(is_completed()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("completed_orders"),
        total(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("lifetime_spend"),
    )


def customer_rfm_scores(buyers: DataFrame) -> DataFrame:
    """``buying_customers``, stored, with each figure's score from 1 to 5 (best)."""
    return quantile_scores(buyers, SCORES, BEST_SCORE)
