"""Typed staging of the raw shop sources.

Staging renames and casts only: every raw row stays (repeats and re-landed
orders included), nothing is trimmed or case-folded except the email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import iso_timestamp, money

STG_ORDERS_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def stg_customers(raw: DataFrame) -> DataFrame:
    """customer_id, customer_name (the raw name), email lower-cased (full
    Unicode lower case, blanks kept), country as is, created_at parsed."""
    return raw.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.lower("email").alias("email"),
        "country",
        iso_timestamp("created_at").alias("created_at"),
    )


def stg_orders_landed(raw: DataFrame) -> DataFrame:
    """Staged orders that keep ``landed_at``, for incremental loads."""
    return raw.select(
        "order_id",
        "customer_id",
        iso_timestamp("order_date").alias("order_date"),
        "status",
        money("total_amount").alias("total_amount"),
        "landed_at",
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """order_date parsed, total_amount as a two-place decimal."""
    return stg_orders_landed(raw).select(*STG_ORDERS_COLUMNS)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with unit_price and subtotal as two-place decimals."""
    return raw.select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_name",
        "category",
        money("unit_price").alias("unit_price"),
        "quantity",
        money("subtotal").alias("subtotal"),
    )


def stg_lake_orders(lake: DataFrame) -> DataFrame:
    """Staged orders read from the month lake, with the folder values as
    integer ``order_year`` and ``order_month`` (folder ``month=03`` gives 3).
    Filters on these columns prune folders (the cast is over partition
    columns only)."""
    return lake.select(
        "order_id",
        "customer_id",
        iso_timestamp("order_date").alias("order_date"),
        "status",
        money("total_amount").alias("total_amount"),
        F.col("year").cast("int").alias("order_year"),
        F.col("month").cast("int").alias("order_month"),
    )


def stg_customer_extract(raw: DataFrame) -> DataFrame:
    """A customer extract staged like the export: email lower-cased,
    created_at parsed; extracted_at kept."""
    return raw.select(
        "customer_id",
        "customer_name",
        F.lower("email").alias("email"),
        "country",
        iso_timestamp("created_at").alias("created_at"),
        "extracted_at",
    )
