"""Order traffic by hour, kept current as change-log files arrive.

The state store remembers every event id, so an event delivered again counts
once however much later it comes, and one row an hour, so a late event counts in
its own hour.  Neither is ever dropped: the ids' state, on disk, grows with the
log.  A log whose repeats come within a known time could bound it by a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import from_epoch_millis, money, total
from sparkmarts.sources.partitioned import PartitionedTable
from sparkmarts.sources.schemas import ORDER_CHANGE_LOG
from sparkmarts.streaming.keyed_stream import run_keyed_stream

HOUR_MS = 3_600_000


def order_flow(events: DataFrame) -> DataFrame:
    """Events by hour: all, created, deleted, and updates to each final status."""

    def updated_to(status: str) -> Column:
        return (F.col("op") == "u") & (F.col("status") == status)

    events = events.select("event_id", "op", "status", "total_amount", "ts_ms").dropDuplicates(["event_id"])
    hour = from_epoch_millis(F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS)))
    amount = F.sum(F.when(updated_to("completed"), money("total_amount")))
    return events.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("op") == "c").alias("created"),
        *[F.count_if(updated_to(s)).alias(s) for s in ("completed", "cancelled", "returned")],
        F.count_if(F.col("op") == "d").alias("deleted"),
        total(F.coalesce(amount, F.lit(0))).alias("completed_amount"),
    )


def run_order_flow_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    location_root: str,
    max_files_per_trigger: int | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Consumes every change-log file available now into ``table`` and returns
    it.  With ``changes_path``, the hours each batch changed are kept as a feed."""
    reader = spark.readStream.schema(ORDER_CHANGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    month = F.date_format("hour_start", "yyyy-MM")
    store = PartitionedTable(spark, table, location_root, month, ["hour_start"], keys_move=False)
    return run_keyed_stream(order_flow(reader.parquet(source_path)), store, checkpoint, changes_path=changes_path)
