"""Declared schemas of the raw shop sources.

Raw files are read with these schemas instead of inferred ones, so a drifted
file fails at read time rather than silently changing a mart.  Timestamps that
arrive as ISO 8601 text stay strings here; staging parses them.
"""

from pyspark.sql import types as T

SHOP_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SHOP_ORDER_LINES = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)

ORDER_CHANGE_LOG = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

CUSTOMER_EXTRACTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

# Source name -> declared schema.  The name is also the file stem inside a
# source folder (``<folder>/<name>.parquet``).
RAW_SCHEMAS = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_lines": SHOP_ORDER_LINES,
    "order_change_log": ORDER_CHANGE_LOG,
    "customer_extracts": CUSTOMER_EXTRACTS,
}

# Folder keys of the orders lake.  ``month`` is read as text so the zero-padded
# folder value survives; staging turns both into integers.
LAKE_PARTITIONS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
    ]
)
