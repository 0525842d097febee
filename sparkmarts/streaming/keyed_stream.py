"""Streaming aggregations whose changed rows are merged into a keyed table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.merge import upsert
from sparkmarts.sources.partitioned import PartitionedTable

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_keyed_stream(
    changed: DataFrame,
    store: PartitionedTable,
    checkpoint: str,
    table_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    changes_path: str | None = None,
) -> DataFrame:
    """Consumes all input available now.  ``changed`` is a streaming aggregation
    by the table's keys; the rows each micro-batch changed, as ``table_rows``
    shapes them, replace those of the same keys in ``store``.  Returns the table.

    With ``changes_path``, the changed rows are also kept as a feed, one
    ``batch_id`` partition per batch, and the merge reads its increment from
    there.  A replayed batch overwrites its own partition only."""
    spark = changed.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = table_rows(batch)
        stored_rows = changes_path is not None
        if stored_rows:
            (
                rows.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(changes_path)
            )
            rows = changes_feed(spark, changes_path).where(F.col("batch_id") == batch_id).drop("batch_id")
        if store.exists():
            store.merge(rows, lambda stored, increment: upsert(stored, increment, store.keys), stored_rows)
        elif batch_id:
            raise RuntimeError(f"{store.name} is gone, though the checkpoint has seen earlier files; start both anew")
        else:
            store.replace(rows)

    # State is kept on disk rather than on the heap.  The query copies the
    # session's settings as it starts.
    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        query = (
            changed.writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    query.awaitTermination()
    return store.read()


def changes_feed(spark: SparkSession, changes_path: str) -> DataFrame:
    """The changed rows of every micro-batch so far, with their batch_id."""
    return spark.read.option("basePath", changes_path).parquet(changes_path)
