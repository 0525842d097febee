"""Order current state kept up to date as change-log files arrive.

A streaming aggregation keeps one state row per order (the latest event by
``ts_ms`` then ``event_id``) in the state store, so a late older event never
replaces a newer one and a redelivered event changes nothing.  In update mode
each micro-batch emits only the orders whose state changed; ``foreachBatch``
merges those rows into the current-state table, which is partitioned by the
month of each order's last change: a batch rewrites only the recent months its
orders move into or out of.
The checkpoint records consumed files and state; after a stop the query
resumes where it left off, and a replayed batch merges the same rows again,
which leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.plans.cdc import EVENT_COLUMNS, EVENT_ORDER, current_state_columns
from sparkmarts.sources.partitioned import PartitionedTable
from sparkmarts.sources.schemas import ORDER_CHANGE_LOG
from sparkmarts.streaming.keyed_stream import run_keyed_stream


def latest_events_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming latest event per order from change-log Parquet files under
    ``source_path`` (a folder or a glob)."""
    reader = spark.readStream.schema(ORDER_CHANGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_path).select(*EVENT_COLUMNS)
    rest = [c for c in EVENT_COLUMNS if c != "order_id"]
    pick = F.max_by(F.struct(*rest), F.struct(*EVENT_ORDER)).alias("_latest")
    return events.groupBy("order_id").agg(pick).select("order_id", "_latest.*")


def run_cdc_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    location_root: str,
    max_files_per_trigger: int | None = None,
    changes_path: str | None = None,
) -> DataFrame:
    """Consumes every change-log file available now into ``table`` and
    returns the table.  Call again later to pick up newer files.

    With ``changes_path``, the orders each micro-batch changed are also kept
    as a feed, one ``batch_id`` partition per batch, for consumers that want
    the changes rather than the state; the merge then reads its increment from
    that partition.  A replayed batch overwrites its own partition only."""
    store = PartitionedTable(
        spark, table, location_root, F.date_format("last_modified_at", "yyyy-MM"), ["order_id"]
    )
    changed = latest_events_stream(spark, source_path, max_files_per_trigger)
    return run_keyed_stream(changed, store, checkpoint, current_state_columns, changes_path)
