"""Jobs that keep tables between runs or work on stored ones.  All rows are made up for the tests."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmarts import jobs
from sparkmarts.operators.changes import keyed_changes
from sparkmarts.operators.history import periods_from_events
from sparkmarts.plans import dashboard, order_sketches, quality, quarantine
from sparkmarts.plans.incremental import stored_audit
from sparkmarts.plans.nightly import NightlyRuns, NightlyTable
from sparkmarts.sources.catalog import publish_table, switch_tables
from sparkmarts.sources.partitioned import PartitionedTable
from sparkmarts.workspace import Workspace


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def workspace(spark, scratch):
    ws = Workspace(scratch)
    ws.database(spark)
    return ws


def night(day):
    return f"2026-01-{day:02} 00:00:00"


def test_a_broken_night_can_be_repeated(spark, scratch, monkeypatch):
    source = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (2, "b", 2), (3, None, 2), (3, None, 3)], "id long, name string, day int")

    def known(store, since, until):
        first = int(since[8:10]) if since else 0
        rows = source.where((F.col("day") >= first) & (F.col("day") < int(until[8:10])))
        return rows.groupBy("id").agg(F.max_by("name", "day").alias("name"))

    def runs(name):
        tables = [NightlyTable(t, ["id"], F.col("name"), known) for t in ("one", "two")]
        ws = Workspace(f"{scratch}/{name}")
        return NightlyRuns(spark, tables, ws.root, ws.database(spark))

    def contents(own):
        return [rows_of(own.table(t).read()) for t in own.tables]

    broken, lines = runs("broken"), []
    lines += broken.run(night(2))
    rewrite = PartitionedTable.rewrite

    def fail_halfway(self, rows, touched):
        if not self.name.endswith("two"):
            return rewrite(self, rows, touched)
        rewrite(self, rows.where("name = 'b'"), ["b"])
        raise OSError("storage is gone")

    monkeypatch.setattr(PartitionedTable, "rewrite", fail_halfway)
    with pytest.raises(OSError, match="storage"):
        broken.run(night(3))
    monkeypatch.setattr(PartitionedTable, "rewrite", rewrite)
    lines += broken.run(night(3))
    assert [x[1:] for x in lines] == [("one", 2, 0, 2), ("two", 2, 0, 2), ("one", 1, 1, 3), ("two", 1, 1, 3)]
    assert contents(broken) == [[(1, "a"), (2, "b"), (3, None)]] * 2
    assert broken.run(night(3)) == lines[2:] and contents(broken) == [[(1, "a"), (2, "b"), (3, None)]] * 2
    assert [x[1:] for x in broken.run(night(4))] == [("one", 0, 0, 3), ("two", 0, 0, 3)]
    with pytest.raises(ValueError, match="later"):
        broken.run(night(3))


def test_sketches_answer_any_range_from_the_stored_table(spark, workspace):
    def sketches(rows):
        pairs = spark.createDataFrame(rows, "order_id long, day string, category string")
        keys = [F.to_date("day").alias("order_day"), "category"]
        return pairs.groupBy(*keys).agg(F.hll_sketch_agg("order_id", 14).alias("order_sketch"))

    name = f"{workspace.database(spark)}.sketches"
    first = [(1, "2026-01-31", "A"), (1, "2026-01-31", "B"), (2, "2026-01-31", None), (3, "2026-02-01", "A")]
    order_sketches.add_sketches(spark, name, sketches(first), workspace.path("t"))
    late = [(4, "2026-01-31", "A"), (1, "2026-01-31", "A")]
    for _ in range(2):
        store = order_sketches.add_sketches(spark, name, sketches(late), workspace.path("t"))

    def orders(*question):
        return order_sketches.orders_between(store, *question).first()[0]

    assert orders("2026-01-01", "2026-03-01") == 4
    assert orders("2026-01-31", "2026-02-01") == 3
    assert orders("2026-01-31", "2026-02-02", ["A"]) == 3
    assert orders("2026-01-31", "2026-02-02", ["B", None]) == 2
    assert orders("2027-01-01", "2027-02-01") == 0
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert rows_of(order_sketches.orders_by_month(store.read())) == sorted(
        [(january, False, "A", 2), (january, False, "B", 1), (january, False, None, 1), (january, True, None, 3),
         (february, False, "A", 1), (february, True, None, 1)], key=repr)


def test_monthly_estimates_stay_within_their_error(spark, tiny_dir):
    found = jobs.daily_category_order_sketches(spark, tiny_dir).collect()
    pairs = spark.read.parquet(f"{tiny_dir}/shop_orders.parquet").join(spark.read.parquet(f"{tiny_dir}/shop_order_lines.parquet"), "order_id")
    pairs = pairs.select(F.substring("order_date", 1, 7).alias("month"), "category", "order_id").distinct().collect()
    exact = {}
    for month, category, order_id in pairs:
        exact.setdefault((month, False, category), set()).add(order_id)
        exact.setdefault((month, True, None), set()).add(order_id)
    assert {(str(r.order_month)[:7], r.all_categories, r.category) for r in found} == set(exact)
    for r in found:
        true = len(exact[str(r.order_month)[:7], r.all_categories, r.category])
        assert abs(r.approx_orders - true) <= max(1, 0.05 * true)


def test_changes_turn_the_old_state_into_the_new(spark):
    schema = "day string, category string, n long, total double"
    same, gone = ("d1", None, 1, 1.0), ("d1", "gone", 1, 1.0)
    old = [same, gone, ("d1", "B", 1, None), ("d1", "C", 1, 1.0), ("d1", "D", 1, 1.0), ("d1", "D", 2, 1.0)]
    new = [same, same, ("d1", "B", 1, 2.0), ("d1", "C", None, 1.0), ("d1", "D", 2, 1.0), ("d2", None, 5, 5.0), ("d2", "E", 1, 1.0), ("d2", "E", 2, 1.0)]
    found = keyed_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["day", "category"]).collect()
    assert {(r.day, r.category): r.change for r in found} == {
        ("d1", "gone"): "delete", ("d1", "B"): "update", ("d1", "C"): "update", ("d1", "D"): "update",
        ("d2", None): "insert", ("d2", "E"): "conflict",
    }
    changed = {(r.day, r.category) for r in found}
    applied = {r for r in old if r[:2] not in changed} | {tuple(r)[:4] for r in found if r.change in ("insert", "update")}
    assert applied == {r for r in new if r[1] != "E"}


def test_periods_have_gaps_where_a_key_ended(spark):
    events = [(1, 10, "a", "c"), (1, 20, "a", "u"), (1, 30, None, "u"), (1, 40, None, "d"), (1, 50, None, "d"), (1, 60, None, "u"), (2, 5, "a", "d")]
    df = spark.createDataFrame(events, "id long, at long, status string, op string")
    found = periods_from_events(df, ["id"], ["status"], "at", F.col("op") == "d")
    assert rows_of(found) == [(1, "a", 10, 30), (1, None, 30, 40), (1, None, 60, None)]


def test_open_periods_are_the_live_orders(spark, odd_dir):
    periods = jobs.order_status_history(spark, odd_dir).where("valid_to IS NULL").select("order_id", "status")
    assert rows_of(periods) == rows_of(jobs.cdc_current_orders_live(spark, odd_dir).select("order_id", "current_status"))


def test_several_tables_switch_together_or_not_at_all(spark, workspace):
    db = workspace.database(spark)
    old = publish_table(spark.range(1), f"{db}.a", workspace.path("t"))
    spark.range(5).write.parquet(workspace.path("next"))
    spark.sql(f"CREATE TABLE {db}.c USING parquet AS SELECT 1 AS id")  # a managed table refuses to switch
    next_version = (workspace.path("next"), old.schema)
    with pytest.raises(RuntimeError, match="managed"):
        switch_tables(spark, {f"{db}.a": next_version, f"{db}.b": next_version, f"{db}.c": next_version})
    assert spark.table(f"{db}.a").count() == 1 and not spark.catalog.tableExists(f"{db}.b")
    switch_tables(spark, {f"{db}.a": next_version, f"{db}.b": next_version})
    assert spark.table(f"{db}.a").count() == spark.table(f"{db}.b").count() == 5


def test_quarantine_publishes_marts_that_pass_every_check(spark, odd_dir):
    rejected = jobs.refresh_with_quarantine(spark, odd_dir)
    assert rejected.count() > 0
    fct = spark.table("marts.fct_daily_sales")
    assert fct.where("category IS NULL OR net_revenue > gross_revenue").count() == 0
    dim = spark.table("marts.dim_customers")
    assert dim.count() == dim.where("email IS NOT NULL").select("customer_id").distinct().count() > 0


def test_more_rows_to_judge_take_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(quarantine, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 5)
    orders = spark.createDataFrame([(i, None) for i in range(99)], "order_id long, reason string")
    columns = "order_item_id long, order_id long, unit_price int, quantity int, subtotal int, category string"
    lines = spark.createDataFrame([(i, i, 1, 1, 1, "Toys") for i in range(100)] * 2, columns)
    judged = quarantine.judged_lines(lines, orders.hint("merge"))
    assert judged.count() == 100 and judged.where("reason = 'unknown_order'").count() == 1
    assert judged.rdd.getNumPartitions() == 20
    relations = {"stg_orders": orders.hint("merge"), "stg_order_items": lines}
    link = [("stg_order_items", "order_id", "stg_orders", "order_id")]
    found = quality.assertion_failures(relations, "", {}, {"stg_order_items": "order_item_id"}, link, {})
    assert {r.check_name: r.failures for r in found.collect()} == {"unique_order_item_id": 100, "relationships_order_id": 2}
    found.explain()
    plan = capsys.readouterr().out
    assert all(re.search(rf"hashpartitioning\({key}#\d+L?, 40\)", plan) for key in ("order_item_id", "order_id"))


def test_audit_finds_rows_changed_by_hand(spark):
    schema = "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"

    def order(order_id, month=1, status="completed"):
        return (order_id, 7, dt.datetime(2026, month, 3), status, None)

    full = [order(i, i % 4 + 1) for i in range(1, 13)]
    stored = [r for r in full if r[0] not in (2, 3)] + [order(3, 4, None), order(99), order(5, 1), order(6, 3)]
    found = stored_audit(spark.createDataFrame(full, schema), spark.createDataFrame(stored, schema))
    assert rows_of(found) == [
        (2, "missing", "completed", None), (3, "stale", "completed", None), (5, "repeated", "completed", None),
        (6, "repeated", "completed", None), (99, "unknown", None, "completed"),
    ]
    same = spark.createDataFrame(full, schema)
    assert stored_audit(same, same).count() == 0


def money(*amounts):
    return map(Decimal, amounts)


def test_dashboard_lines(spark):
    day = dt.datetime(2026, 1, 2, 9)
    dim = spark.createDataFrame(
        [(1, "Ann", "a@x", "", 3, Decimal(30), day, day), (2, "Bob", None, "DE", 0, Decimal(0), None, None)],
        "customer_id long, customer_name string, email string, country string, total_orders long, lifetime_spend decimal(38,2), "
        "first_order_date timestamp_ntz, most_recent_order_date timestamp_ntz",
    )
    fct = spark.createDataFrame(
        [(day.date(), "A", 1, 2, *money(10, 10)), (day.date(), None, 1, 1, *money(40, 30)), (dt.date(2026, 1, 1), "B", 1, 1, *money(5, 0))],
        "order_day date, category string, total_orders long, items_sold long, gross_revenue decimal(38,2), net_revenue decimal(38,2)",
    )
    lines = {(r.panel, r.position): r for r in dashboard.sales_dashboard(dim, fct).collect()}
    assert [lines["kpi", i].amount for i in range(1, 6)] == [2.0, 30.0, 3.0, 15.0, 2.0]
    assert [lines["categories", i].label for i in range(1, 4)] == [None, "A", "B"]
    assert lines["categories", 2].pct_of_total == 25.0 and lines["categories", 2].bar_length == 8
    ann, bob = lines["top_customers", 1], lines["top_customers", 2]
    assert (ann.label, ann.country, ann.first_order) == ("Ann", "N/A", "2026-01-02")
    assert (bob.country, bob.orders, bob.latest_order) == ("DE", 0, "-")
    assert [(lines["trend", i].label, lines["trend", i].orders, lines["trend", i].bar_length) for i in (1, 2)] == [
        ("2026-01-02", 2, 20), ("2026-01-01", 1, 0)]
    assert len(lines) == 12
