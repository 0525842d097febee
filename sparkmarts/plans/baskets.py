"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Each pair of products that share an order, the orders that hold both and
    each, and the lift: how many times more often than chance they meet.

    A basket holds each product once, so an order with very many lines enters the
    join with at most one row a product of the catalog.  Pairs are counted within
    each task before they are shuffled.
    """
    baskets = items.select("order_id", "product_id").distinct()
    a, b = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = together.agg(F.count(F.lit(1)).alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    all_baskets = items.select(F.count_distinct("order_id")).scalar()
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * all_baskets / chance
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
