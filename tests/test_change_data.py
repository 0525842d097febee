"""Change-log state, incremental loads, type 2 history and their streams."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmarts.operators.history import history_problems, point_in_time_join, scd2_snapshot
from sparkmarts.operators.latest import one_row_per_key
from sparkmarts.operators.merge import incremental_rows, sync_columns, upsert
from sparkmarts.plans import cdc, incremental, staging
from sparkmarts.plans.customer_history import build_history, history_from_extracts, snapshot_run
from sparkmarts.sources.schemas import CUSTOMER_EXTRACTS, ORDER_CHANGE_LOG, SHOP_ORDERS
from sparkmarts.streaming.cdc_stream import run_cdc_stream
from sparkmarts.streaming.incremental_stream import run_incremental_stream
from sparkmarts.streaming.keyed_stream import changes_feed
from sparkmarts.streaming.order_flow_stream import run_order_flow_stream
from sparkmarts.workspace import Workspace


def rows_of(df):
    """Rows as tuples in a stable order (NULLs allowed)."""
    return sorted(map(tuple, df.collect()), key=repr)


def event(eid, op, order_id, status, ts_ms):
    ts = dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc).replace(tzinfo=None)
    return (eid, "orders", op, str(order_id), order_id, 9, status, 10.0, ts.isoformat(), ts_ms)


# Invented change events: out of order, a same-millisecond tie, a delete
# followed by nothing, and a delete followed by a re-create.
EVENTS = [
    event("e2", "u", 1, "completed", 200_000),
    event("e1", "c", 1, "pending", 100_000),
    event("e3", "c", 2, "pending", 100_000),
    event("e5", "u", 2, "cancelled", 150_000),
    event("e4", "u", 2, "returned", 150_000),
    event("e6", "c", 3, "pending", 100_000),
    event("e7", "d", 3, None, 300_000),
    event("e8", "d", 4, None, 100_000),
    event("e9", "c", 4, "pending", 200_000),
    event("e9", "c", 4, "pending", 200_000),
]


def test_cdc_current_state_rules(spark):
    log = spark.createDataFrame(EVENTS, ORDER_CHANGE_LOG)
    got = {r.order_id: r for r in cdc.cdc_current_state(log).collect()}
    assert got[1].current_status == "completed"
    assert got[2].current_status == "cancelled"  # greater event id wins a tie
    assert (got[3].last_operation, got[3].current_status) == ("d", None)
    assert got[4].last_operation == "c"
    live = {r.order_id for r in cdc.cdc_current_state(log, drop_deletes=True).collect()}
    assert live == {1, 2, 4}


def _write_in_files(spark, rows, schema, folder, files):
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    for i in range(files):
        part = shuffled[i::files]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_cdc_stream_equals_batch_across_restarts(spark, scratch):
    ws = Workspace(scratch)
    first, second = EVENTS[:5], EVENTS[5:]
    src = ws.path("landing")
    table = f"{ws.database(spark)}.orders_cdc"
    _write_in_files(spark, first, ORDER_CHANGE_LOG, src + "/a", 2)
    run_cdc_stream(spark, src + "/*/*", table, ws.path("ck"), ws.path("tables"), max_files_per_trigger=1)
    # Later files arrive, including an older event for an order already seen.
    late = [event("e0", "u", 1, "returned", 150_000)]
    _write_in_files(spark, second + late, ORDER_CHANGE_LOG, src + "/b", 3)
    streamed = run_cdc_stream(
        spark, src + "/*/*", table, ws.path("ck"), ws.path("tables"), max_files_per_trigger=2,
        changes_path=ws.path("changes"),
    )
    batch = cdc.cdc_current_state(spark.createDataFrame(EVENTS + late, ORDER_CHANGE_LOG))
    assert rows_of(streamed) == rows_of(batch)
    # The changes feed of the second run holds every order that received
    # events in it; the late older event left order 1 at its newer state.
    feed = changes_feed(spark, ws.path("changes"))
    assert feed.select("batch_id").distinct().count() >= 2
    assert {r.order_id for r in feed.collect()} == {1, 3, 4}
    assert {r.current_status for r in feed.where("order_id = 1").collect()} == {"completed"}
    # Running again with nothing new changes nothing.
    again = run_cdc_stream(spark, src + "/*/*", table, ws.path("ck"), ws.path("tables"))
    assert rows_of(again) == rows_of(batch)


def landing(order_id, date, status, landed):
    return (order_id, 1, date, status, 5.0, dt.datetime.fromisoformat(landed))


def test_incremental_stream_latest_landing_wins(spark, scratch):
    ws = Workspace(scratch)
    table = f"{ws.database(spark)}.orders"
    src = ws.path("landing")
    early = [landing(1, "2026-03-01T00:00:00", "pending", "2026-03-01 01:00:00"),
             landing(2, "2026-03-02T00:00:00", "completed", "2026-03-02 01:00:00")]
    spark.createDataFrame(early, SHOP_ORDERS).write.parquet(src + "/1")
    run_incremental_stream(spark, src + "/*", table, ws.path("ck"), ws.path("tables"))
    # A newer landing of order 1, and a late copy of an older landing of 2.
    later = [landing(1, "2026-03-01T00:00:00", "completed", "2026-03-05 01:00:00"),
             landing(2, "2026-03-02T00:00:00", "pending", "2026-03-01 23:00:00")]
    spark.createDataFrame(later, SHOP_ORDERS).write.parquet(src + "/2")
    got = {r.order_id: r.status for r in run_incremental_stream(spark, src + "/*", table, ws.path("ck"), ws.path("tables")).collect()}
    assert got == {1: "completed", 2: "completed"}


def test_high_water_mark_misses_late_and_equal_rows(spark):
    schema = "order_id bigint, order_date timestamp_ntz, status string"
    target = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1, 9), "completed"), (2, dt.datetime(2026, 3, 1, 23), "returned"),
         (3, dt.datetime(2026, 3, 3), "cancelled")], schema)
    source = spark.createDataFrame(
        [(4, dt.datetime(2026, 4, 1, 12), "completed"), (5, dt.datetime(2026, 3, 2), "completed"),
         (6, dt.datetime(2026, 3, 3), "completed"), (1, dt.datetime(2026, 3, 1, 9), "returned")], schema)
    picked = incremental_rows(source, target, "order_date")
    assert [r.order_id for r in picked.collect()] == [4]
    assert incremental_rows(source, None, "order_date").count() == 4
    assert incremental_rows(source, target.where("false"), "order_date").count() == 4
    merged = upsert(target, picked, ["order_id"])
    assert sorted(r.order_id for r in merged.collect()) == [1, 2, 3, 4]
    moved = source.where("order_id = 1").withColumn("order_date", F.lit(dt.datetime(2026, 4, 2)))
    again = upsert(merged, moved, ["order_id"])
    assert again.where("order_id = 1").first().status == "returned"
    assert sorted(map(tuple, upsert(again, moved, ["order_id"]).collect())) == rows_of(again)


def test_sync_columns_follows_new_schema(spark):
    old = spark.createDataFrame([(1, 2.5, "web")], "order_id bigint, total_amount double, channel string")
    new_schema = spark.createDataFrame([], "order_id bigint, status string, total_amount decimal(10,2)").schema
    out = sync_columns(old, new_schema)
    assert out.schema == new_schema
    assert tuple(out.first()) == (1, None, Decimal("2.50"))


def test_incremental_runs_persist_and_rerun_changes_nothing(spark, scratch):
    ws = Workspace(scratch)
    table = f"{ws.database(spark)}.orders_inc"
    rows = staging.stg_orders_landed(spark.createDataFrame([
        landing(1, "2026-01-01T00:00:00", "pending", "2026-01-01 01:00:00"),
        landing(2, "2026-02-01T00:00:00", "pending", "2026-02-01 01:00:00"),
        landing(1, "2026-01-01T00:00:00", "completed", "2026-02-03 01:00:00"),
        landing(3, "2026-02-02T00:00:00", "pending", "2026-02-03 02:00:00"),
    ], SHOP_ORDERS))
    incremental.run_incremental(spark, table, incremental.landed_before(rows, "2026-02-02 00:00:00"), ws.path("t"))
    second = incremental.run_incremental(spark, table, rows, ws.path("t"))
    got = {r.order_id: r.status for r in second.collect()}
    assert got == {1: "pending", 2: "pending", 3: "pending"}  # the status change of order 1 is missed
    rerun = incremental.run_incremental(spark, table, rows, ws.path("t"))
    assert rows_of(rerun) == rows_of(second)
    audit = incremental.gap_audit(incremental.full_reload(rows), rerun).collect()
    assert [(r.order_id, r.gap, r.status_full, r.status_incremental) for r in audit] == [
        (1, "stale", "completed", "pending")
    ]


def test_monthly_cutoffs():
    cuts = incremental.monthly_cutoffs("2025-02-01", "2026-08-01")
    assert len(cuts) == 19 and cuts[0] == "2025-02-01 00:00:00" and cuts[-1] == "2026-08-01 00:00:00"


EXTRACT_1 = dt.datetime(2026, 1, 1, 2)
EXTRACT_2 = dt.datetime(2026, 2, 1, 2)


def extract_rows(at):
    # Invented customer extracts.
    if at == EXTRACT_1:
        return [(1, "Ana", "a@x.com", "ES", "2025-01-01T00:00:00", at),
                (2, "Bo", "b@x.com", "CN", "2025-01-02T00:00:00", at),
                (3, "Cy", "c@x.com", None, "2025-01-03T00:00:00", at),
                (3, "Cy", "c@x.com", None, "2025-01-03T00:00:00", at)]
    return [(1, "Ana", "A@X.com", "PT", "2025-01-01T00:00:00", at),
            (2, "Bo", "b@x.com", "CN", "2025-06-01T00:00:00", at),
            (3, "Cy", "c@x.com", "NG", "2025-01-03T00:00:00", at),
            (4, "Di", None, "US", "2025-01-04T00:00:00", at)]


def test_snapshot_runs(spark, scratch):
    ws = Workspace(scratch)
    table = f"{ws.database(spark)}.history"
    extracts = spark.createDataFrame(extract_rows(EXTRACT_1) + extract_rows(EXTRACT_2), CUSTOMER_EXTRACTS)
    hist = build_history(spark, table, extracts, ws.path("t"))
    rows = hist.collect()
    assert len(rows) == 6
    assert sum(r.valid_to is None for r in rows) == 4
    closed = {r.customer_id: r for r in rows if r.valid_to is not None}
    assert set(closed) == {1, 3} and closed[1].valid_to == EXTRACT_2
    assert history_problems(hist, ["customer_id"]).count() == 0
    rerun = snapshot_run(spark, table, extracts, EXTRACT_2, ws.path("t"))
    assert rows_of(rerun) == sorted(map(tuple, rows), key=repr)
    with pytest.raises(Exception, match="older than the history"):
        snapshot_run(spark, table, extracts, EXTRACT_1, ws.path("t"))
    one_pass = history_from_extracts(extracts)
    assert rows_of(one_pass) == sorted(map(tuple, rows), key=repr)


def test_point_in_time_takes_new_version_at_change_time(spark):
    schema = "customer_id bigint, country string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    hist = spark.createDataFrame(
        [(1, "ES", EXTRACT_1, EXTRACT_2), (1, "PT", EXTRACT_2, None)], schema)
    facts = spark.createDataFrame(
        [(10, 1, EXTRACT_2), (11, 1, EXTRACT_1 - dt.timedelta(days=1)), (12, 2, EXTRACT_2), (13, 1, EXTRACT_1)],
        "order_id bigint, customer_id bigint, order_date timestamp_ntz")
    got = {r.order_id: r.country_at_order for r in
           point_in_time_join(facts, hist, ["customer_id"], "order_date", {"country": "country_at_order"}).collect()}
    assert got == {10: "PT", 11: None, 12: None, 13: "ES"}


def test_history_problems_found(spark):
    schema = "customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    t = [dt.datetime(2026, m, 1) for m in range(1, 6)]
    hist = spark.createDataFrame([
        (1, t[0], None), (1, t[1], None),           # two open versions
        (2, t[0], t[2]), (2, t[1], None),           # overlap
        (3, t[0], t[0]), (3, t[0], None),           # empty interval
        (4, t[0], t[1]), (4, t[1], None),           # fine
        (5, t[0], t[1]),                            # no open version
    ], schema)
    got = {r.customer_id: r.problem for r in history_problems(hist, ["customer_id"]).collect()}
    assert got == {1: "open_count", 2: "overlap", 3: "overlap", 5: "open_count"}


def test_scd2_first_run_and_conflicting_rows(spark):
    current = spark.createDataFrame([(1, "a")], "customer_id bigint, country string")
    first = scd2_snapshot(None, current, ["customer_id"], ["country"], F.lit(EXTRACT_1))
    assert first.first().valid_to is None
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "customer_id bigint, country string")
    with pytest.raises(Exception):
        one_row_per_key(bad, ["customer_id"]).collect()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_replay_in_one_pass_equals_persisted_runs(spark, scratch, table_set):
    import os

    from sparkmarts.sources.files import read_raw
    from tests.conftest import data_root

    rows = staging.stg_orders_landed(read_raw(spark, os.path.join(data_root(), table_set), "shop_orders"))
    cutoffs = incremental.monthly_cutoffs("2025-02-01", "2026-08-01")
    ws = Workspace(scratch)
    runs = incremental.replay_runs(spark, f"{ws.database(spark)}.replay", rows, cutoffs, ws.path("t"))
    assert rows_of(incremental.replay_in_one_pass(rows, cutoffs)) == rows_of(runs)


def test_partitioned_merge_rewrites_only_touched_months(spark, scratch):
    from sparkmarts.sources.partitioned import PartitionedTable

    ws = Workspace(scratch)
    schema = "order_id bigint, order_date timestamp_ntz, status string"
    store = PartitionedTable(
        spark, f"{ws.database(spark)}.orders", ws.path("t"), F.date_format("order_date", "yyyy-MM"), ["order_id"]
    )
    store.replace(spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5), "a"), (2, dt.datetime(2026, 2, 5), "b"), (3, dt.datetime(2026, 3, 5), "c")],
        schema))

    def locations():
        rows = spark.sql(f"SHOW TABLE EXTENDED IN {ws.database(spark)} LIKE 'orders' PARTITION (_part='2026-01')")
        return rows.first()["information"]

    january = locations()
    # Order 2 moves from February to March; order 4 is new in March.
    batch = spark.createDataFrame([(2, dt.datetime(2026, 3, 9), "B"), (4, dt.datetime(2026, 3, 10), "d")], schema)
    merged = store.merge(batch, lambda rows, inc: upsert(rows, inc, ["order_id"]))
    assert rows_of(merged) == [
        (1, dt.datetime(2026, 1, 5), "a"), (2, dt.datetime(2026, 3, 9), "B"),
        (3, dt.datetime(2026, 3, 5), "c"), (4, dt.datetime(2026, 3, 10), "d"),
    ]
    assert sorted(store.partitions()) == ["2026-01", "2026-03"]
    assert locations() == january
    assert store.newest_partition().count() == 3


def test_results_do_not_depend_on_the_session_time_zone(spark, tiny_dir):
    from sparkmarts import jobs

    names = ["scd2_snapshot_step", "orders_incremental_load", "lake_partitions", "daily_metrics_filled"]
    utc = {n: rows_of(getattr(jobs, n)(spark, tiny_dir)) for n in names}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert rows_of(getattr(jobs, n)(spark, tiny_dir)) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _split_into_files(spark, df, folder, parts, order_col):
    # Rows go to files by a hash, so one order's events or landings spread
    # over several files and batches arrive out of time order.
    tagged = df.withColumn("_file", F.pmod(F.xxhash64(order_col, *df.columns[:1]), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(f"{folder}/part-{i:02d}")


def test_streams_over_split_odd_tables_equal_batch(spark, scratch):
    import os

    from sparkmarts.sources.files import read_raw
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    ws = Workspace(scratch)
    log = read_raw(spark, odd, "order_change_log")
    _split_into_files(spark, log, ws.path("log"), 5, "event_id")
    streamed = run_cdc_stream(
        spark, ws.path("log") + "/*/*", f"{ws.database(spark)}.cdc", ws.path("ck1"), ws.path("t"), max_files_per_trigger=2
    )
    assert rows_of(streamed) == rows_of(cdc.cdc_current_state(log))

    orders = read_raw(spark, odd, "shop_orders")
    _split_into_files(spark, orders, ws.path("orders"), 4, "landed_at")
    loaded = run_incremental_stream(
        spark, ws.path("orders") + "/*/*", f"{ws.database(spark)}.orders", ws.path("ck2"), ws.path("t"),
        max_files_per_trigger=1,
    )
    assert rows_of(loaded) == rows_of(incremental.full_reload(staging.stg_orders_landed(orders)))


BASE_DAY = dt.datetime(2026, 1, 1)


def test_incremental_equals_full_load_for_append_only_increasing_times(spark, scratch):
    # Each order lands once, and later landings carry later order dates.
    rows = [
        (i, 1, (BASE_DAY + dt.timedelta(days=i)).isoformat(), "completed", float(i), BASE_DAY + dt.timedelta(days=i, hours=3))
        for i in range(1, 90)
    ]
    staged = staging.stg_orders_landed(spark.createDataFrame(rows, SHOP_ORDERS))
    cutoffs = [str(BASE_DAY + dt.timedelta(days=d)) for d in (15, 30, 45, 60, 75, 100)]
    full = rows_of(incremental.full_reload(staged))
    ws = Workspace(scratch)
    runs = incremental.replay_runs(spark, f"{ws.database(spark)}.inc", staged, cutoffs, ws.path("t"))
    assert rows_of(runs) == full
    assert rows_of(incremental.replay_in_one_pass(staged, cutoffs)) == full
