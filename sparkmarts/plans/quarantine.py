"""A refresh from dirty raw data: bad rows are set aside, the rest is published.

Every staged row gets the first reason that speaks against it, or none.  A
rejected customer rejects its orders, a rejected order its lines.  Rejected
rows go to a quarantine table, whole and with their reason; the marts are built
from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmarts.operators.tasks import task_count
from sparkmarts.plans import pipeline, quality, staging
from sparkmarts.plans.incremental import latest_landing
from sparkmarts.sources.catalog import publish_table
from sparkmarts.sources.files import read_raw

REASON = "reason"
# Orders or order lines that one task searches for copies.
ROWS_PER_TASK = 500_000
ROW_KEYS = {"stg_customers": "customer_id", "stg_orders": "order_id", "stg_order_items": "order_item_id"}


def _first(*reasons: tuple[str, Column]) -> Column:
    """Name of the first condition that holds; NULL when none does."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in reasons])


def judged_customers(customers: DataFrame) -> DataFrame:
    """Distinct staged customers with the reason to reject them.  Of several
    rows with an email and one customer_id the first in column order stays."""
    no_email = F.col("email").isNull()
    own = Window.partitionBy("customer_id", no_email).orderBy("email", "customer_name", "country", "created_at")
    rows = customers.distinct().withColumn("_at", F.row_number().over(own))
    return rows.withColumn(REASON, _first(("missing_email", no_email), ("repeated_key", F.col("_at") > 1))).drop("_at")


def _parents(judged: DataFrame, key: str) -> DataFrame:
    """Keys that stayed, one row each."""
    return judged.where(F.col(REASON).isNull()).select(F.col(key).alias("_parent"))


def judged_orders(orders: DataFrame, customers: DataFrame, now: str) -> DataFrame:
    """Staged orders, one row an order_id, with the reason to reject them."""
    joined = orders.join(_parents(customers, "customer_id"), F.col("customer_id") == F.col("_parent"), "left")
    bad_status = ~F.coalesce(F.col("status").isin(list(quality.ACCEPTED_STATUSES)), F.lit(False))
    reason = _first(
        ("unknown_customer", F.col("_parent").isNull()),
        ("bad_status", bad_status),
        ("future_date", quality.future_order(now)),
    )
    return joined.withColumn(REASON, reason).drop("_parent")


def judged_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct staged order lines with the reason to reject them.

    Copies of a line share its order_id, so one shuffle on it serves both the
    search for copies and the join with the orders."""
    rows = lines.repartition(task_count(lines, ROWS_PER_TASK), "order_id").distinct()
    joined = rows.join(_parents(orders, "order_id"), F.col("order_id") == F.col("_parent"), "left")
    positive = (F.col("unit_price") > 0) & (F.col("quantity") > 0) & (F.col("subtotal") > 0)
    reason = _first(
        ("unknown_order", F.col("_parent").isNull()),
        ("bad_amount", ~F.coalesce(positive, F.lit(False))),
        ("missing_category", F.col("category").isNull()),
    )
    return joined.withColumn(REASON, reason).drop("_parent")


def quarantined(judged: dict[str, DataFrame]) -> DataFrame:
    """The rejected rows of all relations: relation, row_key, reason and the
    whole row as JSON text, NULL fields included."""
    parts = []
    for relation, rows in judged.items():
        columns = [c for c in rows.columns if c != REASON]
        whole = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        parts.append(
            rows.where(F.col(REASON).isNotNull()).select(
                F.lit(relation).alias("relation"), F.col(ROW_KEYS[relation]).alias("row_key"), REASON, whole.alias("row")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_with_quarantine(
    spark: SparkSession, source_dir: str, now: str, location_root: str, database: str
) -> tuple[DataFrame, bool]:
    """Judges the raw rows, stores the rejected ones as table
    ``<database>.quarantine``, and builds, checks and publishes both marts from
    the others.  Returns the stored quarantine and whether the marts were
    published; both are, or neither.

    Judged rows are written once, so that assertions and marts read them from
    storage instead of repeating the joins that judged them.
    """

    def stored(relation: str, rows: DataFrame) -> DataFrame:
        return publish_table(rows, f"{database}.judged_{relation}", location_root)

    raw = {name: read_raw(spark, source_dir, name) for name in ("shop_customers", "shop_orders", "shop_order_lines")}
    customers = stored("stg_customers", judged_customers(staging.stg_customers(raw["shop_customers"])))
    landed = staging.stg_orders_landed(raw["shop_orders"])
    landed = landed.repartition(task_count(landed, ROWS_PER_TASK), "order_id")
    orders = latest_landing(landed).select(*staging.STG_ORDERS_COLUMNS)
    orders = stored("stg_orders", judged_orders(orders, customers, now))
    lines = stored("stg_order_items", judged_lines(staging.stg_order_items(raw["shop_order_lines"]), orders))
    judged = {"stg_customers": customers, "stg_orders": orders, "stg_order_items": lines}
    quarantine = publish_table(quarantined(judged), f"{database}.quarantine", location_root)
    accepted = {relation: rows.where(F.col(REASON).isNull()).drop(REASON) for relation, rows in judged.items()}
    _, published = pipeline.checked_marts(spark, accepted, now, location_root)
    return quarantine, published
