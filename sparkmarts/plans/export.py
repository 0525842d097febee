"""Portable copies of the marts for operational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import timestamp_text
from sparkmarts.operators.changes import keyed_changes

CUSTOMER_PROFILES_TABLE = "operational_customer_profiles"
DAILY_METRICS_TABLE = "operational_daily_category_metrics"
CUSTOMER_PROFILES_KEY = ["customer_id"]
DAILY_METRICS_KEY = ["order_day", "category"]


def customer_profiles_export(dim: DataFrame, synced_at: str) -> DataFrame:
    """The customer dimension with times as text, spend as double (NULL as
    0.0) and the sync time as text on every row."""
    return dim.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        timestamp_text("registered_at").alias("registered_at"),
        "total_orders",
        F.coalesce(F.col("lifetime_spend").cast("double"), F.lit(0.0)).alias("lifetime_spend"),
        timestamp_text("first_order_date").alias("first_order_date"),
        timestamp_text("most_recent_order_date").alias("most_recent_order_date"),
        F.lit(synced_at).alias("synced_at"),
    )


def daily_metrics_export(fct: DataFrame, synced_at: str) -> DataFrame:
    """The daily fact with the day as text, units as a 32-bit integer and
    revenues as double (exact two-place values, never single precision)."""
    return fct.select(
        F.col("order_day").cast("string").alias("order_day"),
        "category",
        "total_orders",
        F.col("items_sold").cast("int").alias("items_sold"),
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        F.lit(synced_at).alias("synced_at"),
    )


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], synced_at: str) -> DataFrame:
    """What an operational table needs to follow from one export to the next:
    its changed rows with all export columns, the kind of change and the new
    sync time.  Earlier sync times aren't compared."""
    changes = keyed_changes(old.drop("synced_at"), new.drop("synced_at"), keys)
    return changes.withColumn("synced_at", F.lit(synced_at))


def change_summary(profiles: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row for each changed key of the two operational tables."""
    no_text, no_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    summary = [
        (profiles, CUSTOMER_PROFILES_TABLE, F.col("customer_id"), no_text, no_text, "lifetime_spend"),
        (metrics, DAILY_METRICS_TABLE, no_id, F.col("order_day"), F.col("category"), "net_revenue"),
    ]
    first, second = (
        rows.select(
            F.lit(target).alias("target_table"),
            customer.alias("customer_id"),
            day.alias("order_day"),
            category.alias("category"),
            "change",
            "total_orders",
            F.col(amount).alias("amount"),
        )
        for rows, target, customer, day, category, amount in summary
    )
    return first.unionByName(second)


def native_copy(df: DataFrame, synced_at: str) -> DataFrame:
    """A mart with its own types plus a ``synced_at`` timestamp column."""
    return df.withColumn("synced_at", F.lit(synced_at).cast("timestamp_ntz"))
