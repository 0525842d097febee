"""Restartable stream that loads newly landed order rows into the keyed
orders table.

The file source's checkpoint records which landing files were consumed, so a
restarted query neither loses nor reloads rows.  Every row is upserted by
order_id and the stored row keeps its ``landed_at``: per order the row that
landed last wins, whatever the micro-batch boundaries, and replaying a batch
changes nothing.  The table is partitioned by order month and each batch
rewrites only the months its rows touch.  No high-water filter on order_date
is applied, since that would make the result depend on batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.latest import latest_per_key
from sparkmarts.operators.merge import upsert_newer
from sparkmarts.plans.staging import STG_ORDERS_COLUMNS, stg_orders_landed
from sparkmarts.sources.partitioned import PartitionedTable
from sparkmarts.sources.schemas import SHOP_ORDERS

KEY = ["order_id"]
VERSION = ["landed_at"]


def run_incremental_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    location_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consumes every landing file available now into ``table`` (which keeps
    ``landed_at``) and returns the table in the staged orders shape."""
    reader = spark.readStream.schema(SHOP_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = stg_orders_landed(reader.parquet(source_path))

    store = PartitionedTable(spark, table, location_root, F.date_format("order_date", "yyyy-MM"), KEY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(batch, KEY, VERSION)
        if store.exists():
            store.merge(rows, lambda stored, increment: upsert_newer(stored, increment, KEY, VERSION))
        elif batch_id:
            raise RuntimeError(f"{table} is gone, though the checkpoint has seen earlier files; start both anew")
        else:
            store.replace(rows)

    query = (
        staged.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.table(table).select(*STG_ORDERS_COLUMNS)
