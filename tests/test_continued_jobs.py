"""Jobs over a storage root continue from their last run; hot keys are split."""

import pytest
from pyspark.sql import functions as F

from sparkmarts import jobs
from sparkmarts.operators.history import point_in_time_join, scd2_from_snapshots
from sparkmarts.plans.customer_history import history_from_extracts
from sparkmarts.sources.schemas import ORDER_CHANGE_LOG
from sparkmarts.streaming.keyed_stream import changes_feed


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def change(event_id, order_id, status, ts_ms):
    """A made-up change event."""
    time = f"2026-06-01T00:00:00.{ts_ms:06d}"
    return (event_id, "orders", "u", str(order_id), order_id, 9, status, 10.0, time, ts_ms)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, ORDER_CHANGE_LOG).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_stream_reads_only_new_files(spark, scratch):
    source, store = f"{scratch}/in", f"{scratch}/store"
    land(spark, source, "order_change_log", [change("a", 1, "pending", 1), change("b", 2, "pending", 1)])
    jobs.cdc_current_orders_stream(spark, source, store)
    land(spark, source, "order_change_log_2", [change("c", 2, "completed", 2)])
    state = jobs.cdc_current_orders_stream(spark, source, store)
    assert {r.order_id: r.current_status for r in state.collect()} == {1: "pending", 2: "completed"}
    feed = changes_feed(spark, f"{store}/cdc_stream/changes")
    assert rows_of(feed.select("batch_id", "order_id")) == [(0, 1), (0, 2), (1, 2)]

    spark.sql(f"DROP TABLE {_only_table(spark, 'orders_cdc_current', store)}")
    land(spark, source, "order_change_log_3", [change("d", 1, "completed", 3)])
    with pytest.raises(Exception, match="is gone"):
        jobs.cdc_current_orders_stream(spark, source, store)


def _only_table(spark, name, store):
    found = [d.name for d in spark.catalog.listDatabases() if store in d.locationUri]
    assert len(found) == 1
    return f"{found[0]}.{name}"


def test_history_applies_only_new_extracts(spark, tiny_dir, scratch, monkeypatch):
    extracts = spark.read.parquet(f"{tiny_dir}/customer_extracts.parquet")
    split = F.lit("2026-04-15").cast("timestamp_ntz")
    extracts.where(F.col("extracted_at") < split).write.parquet(f"{scratch}/early/customer_extracts.parquet")
    jobs.customers_snapshot(spark, f"{scratch}/early", f"{scratch}/store")
    applied = []
    run = jobs.customer_history.snapshot_run
    monkeypatch.setattr(jobs.customer_history, "snapshot_run", lambda *a: applied.append(str(a[3])[:10]) or run(*a))
    history = jobs.customers_snapshot(spark, tiny_dir, f"{scratch}/store")
    assert applied == ["2026-05-01", "2026-06-01"]
    columns = history.columns
    assert rows_of(history) == rows_of(history_from_extracts(extracts).select(*columns))


def test_lake_readers_take_the_stored_lake(spark, tiny_dir, scratch):
    jobs.orders_lake_write(spark, tiny_dir, scratch)
    stored = jobs.read_lake_month(spark, f"{scratch}/no-source-needed", scratch)
    assert rows_of(stored) == rows_of(jobs.read_lake_month(spark, tiny_dir))


def test_point_in_time_join_splits_a_hot_key(spark, scratch):
    time = F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") % 1000).cast("timestamp_ntz")
    who = F.when(F.col("id") % 10 < 6, F.lit(7)).otherwise(F.col("id") % 5000).cast("long")
    spark.range(0, 400_000, 1, 16).select("id", who.alias("k"), time.alias("at")).write.parquet(f"{scratch}/facts")
    seen = F.timestamp_seconds(F.lit(1_760_000_000) + 500 * F.col("n")).cast("timestamp_ntz")
    extracts = spark.range(5000).withColumn("n", F.explode(F.array(F.lit(0), F.lit(1))))
    extracts = extracts.select(F.col("id").alias("k"), F.col("n").cast("string").alias("v"), seen.alias("seen"))
    extracts.write.parquet(f"{scratch}/extracts")
    history = scd2_from_snapshots(spark.read.parquet(f"{scratch}/extracts"), ["k"], ["v"], "seen")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = point_in_time_join(spark.read.parquet(f"{scratch}/facts"), history, ["k"], "at", {"v": "v"})
        found = dict(map(tuple, joined.groupBy("v").count().collect()))
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert found == {"0": 200_000, "1": 200_000}
    assert "SortMergeJoin(skew=true)" in plan
