"""The month lake, the checked warehouse build, sketches, export key checks
and the shape of the physical plans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sparkmarts import jobs
from sparkmarts.plans import marts, pipeline, staging
from sparkmarts.sources.files import read_lake, read_raw, write_lake
from sparkmarts.sources.jdbc import DuplicateKeyError, assert_unique_key
from sparkmarts.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDER_LINES, SHOP_ORDERS
from sparkmarts.workspace import Workspace

LANDED = dt.datetime(2026, 4, 2)


def test_lake_round_trip_and_pruning(spark, tiny_dir, scratch):
    root = os.path.join(scratch, "lake")
    raw = read_raw(spark, tiny_dir, "shop_orders")
    write_lake(raw, root, "order_date", sort_col="order_id")
    months = sorted(os.listdir(os.path.join(root, "year=2026")))
    assert "month=03" in months
    lake = read_lake(spark, root)
    assert lake.count() == raw.count()
    # Year and month live only in folder names.
    some_file = next(
        os.path.join(d, f) for d, _, fs in os.walk(os.path.join(root, "year=2026", "month=03")) for f in fs
        if f.endswith(".parquet")
    )
    assert set(spark.read.parquet(some_file).columns) == set(raw.columns)
    # Deliberately corrupt a file of another month: reading March must not
    # open it, while reading the whole lake must.
    other = next(
        os.path.join(d, f) for d, _, fs in os.walk(os.path.join(root, "year=2025", "month=01")) for f in fs
        if f.endswith(".parquet")
    )
    with open(other, "wb") as fh:
        fh.write(b"not parquet")
    expected = raw.where(F.col("order_date").startswith("2026-03")).count()
    assert read_lake(spark, root).where("year = 2026 AND month = '03'").count() == expected
    assert staging.stg_lake_orders(read_lake(spark, root)).where("order_year = 2026 AND order_month = 3").count() == expected
    with pytest.raises(Exception):
        read_lake(spark, root).count()


def test_lake_overwrite_touches_only_months_present(spark, scratch):
    root = os.path.join(scratch, "lake")
    rows = [(1, 1, "2026-01-05T00:00:00", "completed", 1.0, LANDED),
            (2, 1, "2026-02-05T00:00:00", "completed", 1.0, LANDED)]
    write_lake(spark.createDataFrame(rows, SHOP_ORDERS), root)
    again = [(3, 1, "2026-02-06T00:00:00", "returned", 1.0, LANDED)]
    write_lake(spark.createDataFrame(again, SHOP_ORDERS), root)
    got = {(r.month, r.order_id) for r in read_lake(spark, root).collect()}
    assert got == {("01", 1), ("02", 3)}


def test_refresh_publishes_nothing_when_staging_fails(spark, tiny_dir):
    out = jobs.refresh_warehouse(spark, tiny_dir).collect()
    assert len(out) == 29
    assert not any(r.published for r in out)
    marts_rows = [r for r in out if r.relation in ("dim_customers", "fct_daily_sales")]
    assert all(r.outcome == "skipped" and r.failures is None for r in marts_rows)
    assert any(r.outcome == "fail" for r in out)


def _clean_sources(spark, folder):
    # Invented rows that pass every assertion.
    customers = [(1, "Ana", "a@x.com", "ES", "2026-01-01T00:00:00"), (2, "Bo", "b@x.com", "CN", "2026-01-02T00:00:00")]
    orders = [(10, 1, "2026-03-01T10:00:00", "completed", 5.0, LANDED), (11, 2, "2026-03-02T10:00:00", "returned", 3.0, LANDED)]
    lines = [(100, 10, 7, "Pen", "Office", 2.5, 2, 5.0), (101, 11, 8, "Ink", "Office", 3.0, 1, 3.0)]
    spark.createDataFrame(customers, SHOP_CUSTOMERS).write.parquet(f"{folder}/shop_customers.parquet")
    spark.createDataFrame(orders, SHOP_ORDERS).write.parquet(f"{folder}/shop_orders.parquet")
    spark.createDataFrame(lines, SHOP_ORDER_LINES).write.parquet(f"{folder}/shop_order_lines.parquet")


def test_refresh_publishes_clean_marts_and_keeps_them_on_failure(spark, scratch, tiny_dir):
    _clean_sources(spark, scratch)
    ws = Workspace(os.path.join(scratch, "ws"))
    out = pipeline.refresh_warehouse(spark, scratch, jobs.DATASET_NOW, ws.path("warehouse")).collect()
    assert all(r.outcome == "pass" and r.published for r in out)
    assert spark.table("marts.dim_customers").count() == 2
    before = sorted(map(tuple, spark.table("marts.fct_daily_sales").collect()))
    failed = pipeline.refresh_warehouse(spark, tiny_dir, jobs.DATASET_NOW, ws.path("warehouse")).collect()
    assert not any(r.published for r in failed)
    assert sorted(map(tuple, spark.table("marts.fct_daily_sales").collect())) == before


def test_run_elt_counts(spark, tiny_dir):
    got = {r.relation: (r.kind, r.row_count) for r in jobs.run_elt(spark, tiny_dir).collect()}
    assert got["stg_orders"] == ("view", read_raw(spark, tiny_dir, "shop_orders").count())
    assert got["dim_customers"][0] == "table"


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_sketched_counts_within_bounds(spark, table_set):
    from tests.conftest import data_root

    d = os.path.join(data_root(), table_set)
    exact = {(r.order_day, r.category): r.total_orders for r in jobs.fct_daily_sales(spark, d).collect()}
    approx = {(r.order_day, r.category): r.total_orders for r in jobs.approx_daily_category_orders(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n
    per_cat = {}
    orders = staging.stg_orders(read_raw(spark, d, "shop_orders"))
    items = staging.stg_order_items(read_raw(spark, d, "shop_order_lines"))
    for r in marts.order_line_pairs(orders, items).groupBy("category").agg(F.count_distinct("order_id").alias("n")).collect():
        per_cat[r.category] = r.n
    for r in jobs.approx_category_orders(spark, d).collect():
        assert abs(r.approx_orders - per_cat[r.category]) <= 0.05 * per_cat[r.category]


def test_export_key_check_fails_before_writing(spark, tiny_dir):
    dim = jobs.customer_profiles_export(spark, tiny_dir)
    with pytest.raises(DuplicateKeyError):
        assert_unique_key(dim, ["customer_id"], "operational_customer_profiles")
    fct = jobs.daily_metrics_export(spark, tiny_dir)
    assert assert_unique_key(fct, ["order_day", "category"], "operational_daily_category_metrics") is True


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_columns(spark, tiny_dir):
    for name in ["fct_daily_sales", "dim_customers", "cdc_current_orders", "quality_report", "category_share"]:
        df = getattr(jobs, name)(spark, tiny_dir)
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    scan = staging.stg_orders(read_raw(spark, tiny_dir, "shop_orders")).select("order_id")
    assert "ReadSchema: struct<order_id:bigint>" in _plan(scan)


def test_epoch_millis_reads_wall_time_as_utc(spark, tiny_dir):
    from sparkmarts.functions.scalars import epoch_millis

    log = read_raw(spark, tiny_dir, "order_change_log")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert log.where(epoch_millis("event_timestamp") != F.col("ts_ms")).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sorted_write_and_month_read(spark, tiny_dir, scratch):
    from sparkmarts.sources.files import read_lake_month, write_sorted

    log = read_raw(spark, tiny_dir, "order_change_log")
    path = os.path.join(scratch, "log")
    write_sorted(log, path, "ts_ms")
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    ranges = [spark.read.parquet(os.path.join(path, f)).agg(F.min("ts_ms"), F.max("ts_ms")).first() for f in files]
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == log.count()
    root = os.path.join(scratch, "lake")
    write_lake(read_raw(spark, tiny_dir, "shop_orders"), root)
    month = read_lake_month(spark, root, 2026, 3)
    assert month.count() == read_raw(spark, tiny_dir, "shop_orders").where(F.col("order_date").startswith("2026-03")).count()


def test_daily_build_steps_and_rerun(spark, tiny_dir, scratch):
    ws = Workspace(scratch)
    db = ws.database(spark)
    first = pipeline.daily_build(spark, tiny_dir, jobs.DATASET_NOW, ws.path("w"), db).collect()
    assert [r.relation for r in first] == [
        "stg_customers", "stg_orders", "stg_order_items", "dim_customers", "fct_daily_sales",
        "fct_orders_incremental", "customers_snapshot", "stg_orders_cdc_current",
    ]
    assert [r.outcome for r in first if r.relation in ("dim_customers", "fct_daily_sales")] == ["skipped", "skipped"]
    history = {r.relation: r.row_count for r in first}["customers_snapshot"]
    assert history == jobs.customers_snapshot(spark, tiny_dir).count()
    again = pipeline.daily_build(spark, tiny_dir, jobs.DATASET_NOW, ws.path("w"), db).collect()
    assert [(r.relation, r.row_count) for r in again] == [(r.relation, r.row_count) for r in first]


def test_fact_distinct_count_reuses_join_partitioning(spark, tiny_dir):
    # At scale the lines do not fit a broadcast; with a shuffled join the
    # distinct count must not add a shuffle of its own.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs._fct(spark, tiny_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_command_line_runs_a_job(spark, tiny_dir, capsys):
    from sparkmarts.__main__ import main

    assert main(["check_accepted_status", tiny_dir, "3"]) == 0
    assert "status" in capsys.readouterr().out
    assert main(["no_such_job", tiny_dir]) == 2
    assert main(["_staged", tiny_dir]) == 2
