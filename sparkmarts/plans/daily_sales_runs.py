"""The daily sales fact kept up to date by runs instead of full rebuilds.

A run recomputes only the order days on which something landed since the run
before it, and stores only the rows whose figures differ, with the time of the
run.  ``plans.nightly`` keeps the record that makes a broken run repeatable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import iso_timestamp, ts_literal
from sparkmarts.plans import marts, staging
from sparkmarts.plans.nightly import NightlyTable
from sparkmarts.sources.files import read_raw, text_slice, time_slice
from sparkmarts.sources.partitioned import PartitionedTable

FIGURES = ["total_orders", "items_sold", "gross_revenue", "net_revenue"]
COLUMNS = ["order_day", "category", *FIGURES, "changed_at"]
# Stands for the category in the key, as a key can't be NULL.
CATEGORY_KEY = "category_key"


def daily_sales_table(spark: SparkSession, source_dir: str, last_run: str) -> NightlyTable:
    """The stored fact.  A run sees the orders landed before it, and all order
    lines; ``last_run`` and later ones see every landed order."""

    def rows(store: PartitionedTable, since: str | None, until: str) -> DataFrame:
        seen_until = None if until >= last_run else until
        seen = time_slice(read_raw(spark, source_dir, "shop_orders"), "landed_at", None, seen_until)
        days = None
        if since is not None:
            landed = time_slice(read_raw(spark, source_dir, "shop_orders"), "landed_at", since, seen_until)
            order_day = F.to_date(iso_timestamp("order_date"))
            # One value for each calendar day.
            days = sorted(r[0] for r in landed.select(order_day).distinct().collect())
            bounds = (str(days[0]), str(days[-1])) if days else (None, None)
            seen = text_slice(seen, "order_date", *bounds).where(order_day.isin(days))
        items = staging.stg_order_items(read_raw(spark, source_dir, "shop_order_lines"))
        fact = marts.fct_daily_sales(staging.stg_orders(seen), items)
        fact = fact.withColumn(CATEGORY_KEY, F.coalesce(F.concat(F.lit("="), "category"), F.lit("none")))
        if days is not None:
            stored = store.read_only(sorted({f"{day:%Y-%m}" for day in days}))
            fact = _differing(fact, stored)
        # The caller reads the rows more than once.
        path = f"{store.root}/recomputed/{uuid.uuid4().hex}"
        fact.withColumn("changed_at", ts_literal(until)).write.parquet(path)
        return spark.read.parquet(path)

    month = F.date_format("order_day", "yyyy-MM")
    return NightlyTable("fct_daily_sales", ["order_day", CATEGORY_KEY], month, rows, keys_move=False)


def _differing(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that are not stored, or with other figures (NULL equal to NULL)."""
    keys = ["order_day", CATEGORY_KEY]
    old = stored.select(*keys, F.struct(*FIGURES).alias("_old"))
    return fact.join(old, keys, "left").where(~F.col("_old").eqNullSafe(F.struct(*FIGURES))).drop("_old")
