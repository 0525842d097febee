"""Time filters open only the files of their own days."""

import glob

import pytest
from pyspark.sql import functions as F

from sparkmarts.plans import customer_history, metrics, staging
from sparkmarts.sources.files import read_raw, text_slice, time_slice, write_days


def spoil(pattern):
    """Make files unreadable that a test expects nobody to open."""
    for path in glob.glob(pattern, recursive=True):
        with open(path, "wb") as f:
            f.write(b"unreadable")


def scanned_rows(df):
    """Rows that the file scans of an executed plan returned."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.finalPhysicalPlan().collectLeaves() if hasattr(plan, "finalPhysicalPlan") else plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        leaf = leaf.plan().collectLeaves().apply(0) if "QueryStage" in leaf.nodeName() else leaf
        total += leaf.metrics().apply("numOutputRows").value()
    return total


def test_a_snapshot_opens_only_its_own_extract(spark, tiny_dir, scratch):
    write_days(read_raw(spark, tiny_dir, "customer_extracts"), f"{scratch}/customer_extracts.parquet", "extracted_at")
    extracts = read_raw(spark, scratch, "customer_extracts")
    times = customer_history.extract_times(extracts)
    assert len(glob.glob(f"{scratch}/customer_extracts.parquet/day=*")) == len(times) == 12
    expected = read_raw(spark, tiny_dir, "customer_extracts").where(F.col("extracted_at") == times[5]).distinct().count()
    for day in {str(t)[:10] for t in times} - {str(times[5])[:10]}:
        spoil(f"{scratch}/customer_extracts.parquet/day={day}/*.parquet")
    assert customer_history.staged_extract(extracts, times[5]).count() == expected
    with pytest.raises(Exception, match="(?i)parquet"):
        customer_history.staged_extract(extracts, times[4]).count()


def test_bounds_include_their_start_and_not_their_end(spark):
    times = ["2026-01-01 00:00:00", "2026-01-02 10:00:00", "2026-01-03 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("at"))
    df = df.withColumn("day", F.to_date("at"))
    assert [str(r.at) for r in time_slice(df, "at", times[0], times[2]).collect()] == times[:2]
    assert time_slice(df, "at", None, None).count() == 3 and time_slice(df, "at", times[1], None).columns == ["at"]


def test_metrics_of_a_month_skip_the_other_files(spark, tiny_dir, scratch):
    raw = read_raw(spark, tiny_dir, "shop_orders")
    raw.repartitionByRange(16, "order_date").write.parquet(f"{scratch}/shop_orders.parquet")
    start, end = "2026-03-01 00:00:00", "2026-04-01 00:00:00"

    def month(bounds):
        orders = staging.stg_orders(text_slice(read_raw(spark, scratch, "shop_orders"), "order_date", *bounds))
        return metrics.metrics_over_time(orders, "month", start, end, period_col="metric_month")

    sliced, whole = month((start, end)), month((None, None))
    assert sliced.collect() == whole.collect() != []
    assert scanned_rows(sliced) < raw.count() / 3 < scanned_rows(whole)
