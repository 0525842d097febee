"""Scores, product pairs, the fact kept by runs, order traffic by hour and the
history audit.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkmarts import jobs
from sparkmarts.operators import scores
from sparkmarts.plans.baskets import products_bought_together
from sparkmarts.plans.customer_history import HISTORY_COLUMNS, stored_history_audit
from sparkmarts.plans.segments import buying_customers, customer_rfm_scores
from sparkmarts.sources.schemas import ORDER_CHANGE_LOG, SHOP_ORDER_LINES, SHOP_ORDERS
from sparkmarts.streaming.keyed_stream import changes_feed
from sparkmarts.streaming.order_flow_stream import run_order_flow_stream
from sparkmarts.workspace import Workspace


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_equal_values_score_alike(spark):
    values = [7] * 5 + [1, 2, 3, 90, 100]
    rows = spark.createDataFrame([(v,) for v in values], "spend long")
    got = {r.spend: r.score for r in scores.quantile_scores(rows, {"spend": "score"}, 5).collect()}
    assert got == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
    assert scores.quantile_scores(rows.where("false"), {"spend": "score"}, 5).count() == 0


def test_scores_do_not_depend_on_ranges(spark, monkeypatch):
    monkeypatch.setattr(scores, "RANGES", 3)
    rows = spark.range(1000).select((F.col("id") * 37 % 211).alias("v"))
    values = [r.v for r in rows.collect()]
    got = scores.quantile_scores(rows, {"v": "score"}, 5).distinct().collect()
    assert {r.v: r.score for r in got} == {v: 1 + 5 * sum(w < v for w in values) // 1000 for v in set(values)}


def test_only_completed_orders_make_a_buyer(spark):
    day = dt.datetime(2026, 1, 1, 9)
    orders = [(1, 1, day, "completed", None), (2, 1, day, "returned", Decimal(9)), (3, 2, day, "Completed", Decimal(9))]
    schema = "order_id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
    got = customer_rfm_scores(buying_customers(spark.createDataFrame(orders, schema)))
    assert rows_of(got) == [(1, day, 1, Decimal("0.00"), 1, 1, 1)]


def test_baskets_count_each_product_once(spark):
    lines = [(1, 10), (1, 10), (1, 20), (2, 20), (2, 10), (3, 30), (4, 20), (4, 30)]
    got = rows_of(products_bought_together(spark.createDataFrame(lines, "order_id long, product_id long")))
    assert got == [(10, 20, 2, 2, 3, 2 * 4 / 6), (20, 30, 1, 3, 2, 1 * 4 / 6)]


def test_fact_rows_tell_which_run_changed_them(spark, scratch):
    def order(order_id, day, landed, status="completed"):
        return (order_id, 1, f"2026-01-{day:02}T09:00:00", status, 5.0, dt.datetime(2026, 1, landed, 12))

    def line(order_id, category):
        return (order_id, order_id, 1, "thing", category, 5.0, 1, 5.0)

    def run(*times):
        got = jobs.fct_daily_sales_incremental(spark, f"{scratch}/raw", times, f"{scratch}/store")
        return {(r.order_day.day, r.category): (r.total_orders, int(r.net_revenue), r.changed_at.day) for r in got.collect()}

    # Order 4 lands late for day 2, order 1 lands again unchanged, order 5 has no lines.
    orders = [order(1, 1, 1), order(2, 2, 2), order(3, 5, 5), order(4, 2, 6), order(1, 1, 6), order(5, 3, 6)]
    lines = [line(1, "A"), line(2, "A"), line(3, None), line(4, None)]
    spark.createDataFrame(orders, SHOP_ORDERS).write.parquet(f"{scratch}/raw/shop_orders.parquet")
    spark.createDataFrame(lines, SHOP_ORDER_LINES).write.parquet(f"{scratch}/raw/shop_order_lines.parquet")
    third, sixth, ninth, tenth = (f"2026-01-{day:02} 00:00:00" for day in (3, 6, 9, 10))
    first = {(1, "A"): (1, 5, 3), (2, "A"): (1, 5, 3)}
    assert run(third, sixth, ninth) == first | {(5, None): (1, 5, 6), (2, None): (1, 5, 9), (1, "A"): (1, 10, 9)}
    # Repeating the latest run, or one with nothing new, changes nothing.
    assert run(ninth) == run(tenth) == run(tenth)


def test_order_flow_counts_repeated_and_late_events_once(spark, scratch):
    def event(event_id, op, status, hour, minute=0):
        at = dt.datetime(2026, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
        return (event_id, "orders", op, "1", 1, 9, status, 2.5, at.isoformat()[:19], int(at.timestamp() * 1000))

    ws = Workspace(scratch)
    table = f"{ws.database(spark)}.order_flow"

    def consume(name, events):
        spark.createDataFrame(events, ORDER_CHANGE_LOG).coalesce(1).write.parquet(ws.path("landing", name))
        return rows_of(
            run_order_flow_stream(
                spark, ws.path("landing", "*"), table, ws.path("checkpoint"), ws.path("tables"), changes_path=ws.path("changes")
            )
        )

    def hour(h, *counts, amount):
        return (dt.datetime(2026, 3, 1, h), *counts, Decimal(amount))

    early = [event("a", "c", "pending", 1), event("b", "u", "completed", 2, 59), event("b", "u", "completed", 2, 59)]
    assert consume("1", early) == [hour(1, 1, 1, 0, 0, 0, 0, amount="0.00"), hour(2, 1, 0, 1, 0, 0, 0, amount="2.50")]
    # After a restart: event b again, a late event of hour 1, a delete that keeps its status.
    later = [event("b", "u", "completed", 2, 59), event("c", "u", None, 1, 30), event("d", "d", "completed", 3)]
    assert consume("2", later) == [
        hour(1, 2, 1, 0, 0, 0, 0, amount="0.00"), hour(2, 1, 0, 1, 0, 0, 0, amount="2.50"), hour(3, 1, 0, 0, 0, 0, 1, amount="0.00")
    ]
    feed = changes_feed(spark, ws.path("changes"))
    last = feed.agg(F.max("batch_id")).first()[0]
    assert {r.hour_start.hour for r in feed.where(F.col("batch_id") == last).collect()} == {1, 3}


def test_history_audit_finds_versions_changed_by_hand(spark):
    def version(customer, month, until=None, country="DE"):
        end = until and dt.datetime(2026, until, 1)
        return (customer, "Ann", None, country, dt.datetime(2025, 1, 1), dt.datetime(2026, month, 1), end)

    types = ["long", "string", "string", "string", "timestamp_ntz", "timestamp_ntz", "timestamp_ntz"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(HISTORY_COLUMNS, types, strict=True))
    rebuilt = [version(1, 1, 2), version(1, 2), version(2, 1), version(3, 3, 4), version(4, 4)]
    stored = [version(1, 1), version(2, 1, country=None), version(3, 3, 4), version(3, 3, 4), version(4, 4), version(5, 5)]
    found = stored_history_audit(spark.createDataFrame(rebuilt, schema), spark.createDataFrame(stored, schema))
    at = {m: dt.datetime(2026, m, 1) for m in range(1, 6)}
    assert rows_of(found) == sorted(
        [
            (1, at[1], "changed", None, at[2]), (1, at[2], "missing", None, None), (2, at[1], "changed", None, None),
            (3, at[3], "repeated", None, at[4]), (5, at[5], "extra", None, None),
        ],
        key=repr,
    )
