"""Rules of single reports, exports and checks on hand-built rows (all invented)."""

import datetime as dt
from decimal import Decimal

from sparkmarts.operators.history import VALID_FROM, VALID_TO
from sparkmarts.plans import customer_history, export, marts, quality, reports, staging
from sparkmarts.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDER_LINES, SHOP_ORDERS

LANDED = dt.datetime(2026, 4, 2)
FCT = (
    "order_day date, category string, total_orders bigint, items_sold bigint, "
    "gross_revenue decimal(38,2), net_revenue decimal(38,2)"
)
DAY = dt.date(2026, 3, 2)


def _orders(spark, *rows):
    return staging.stg_orders(spark.createDataFrame([(*row, LANDED) for row in rows], SHOP_ORDERS))


def _lines(spark, *rows):
    return staging.stg_order_items(spark.createDataFrame(list(rows), SHOP_ORDER_LINES))


def test_reconciliation_lists_orders_whose_lines_add_up_otherwise(spark):
    at = "2026-03-01T00:00:00"
    orders = _orders(
        spark, (1, 1, at, "completed", 8.5), (2, 1, at, "completed", 10.0), (3, 1, at, "returned", 3.0), (4, 1, at, "returned", None)
    )
    lines = _lines(
        spark,
        (1, 1, 1, "a", "c", 8.5, 1, 8.5),
        (2, 2, 1, "a", "c", 4.0, 1, 4.0),
        (2, 2, 1, "a", "c", 4.0, 1, 4.0),  # the same line again counts once
        (3, 2, 1, "a", "c", 6.0, 1, None),
        (4, 9, 1, "a", "c", 6.0, 1, 6.0),
    )
    got = sorted(tuple(r) for r in marts.order_total_reconciliation(orders, lines).collect())
    assert got == [
        (2, Decimal("10.00"), Decimal("4.00"), Decimal("6.00")),
        (3, Decimal("3.00"), Decimal("0.00"), Decimal("3.00")),
    ]


def test_category_gross_revenue_is_null_without_subtotals(spark):
    lines = _lines(
        spark,
        (1, 1, 1, "a", "x", 1.0, 1, 1.25),
        (2, 1, 1, "a", "x", 1.0, 1, 2.5),
        (3, 1, 1, "a", None, 1.0, 1, 7.0),
        (4, 1, 1, "a", "y", 1.0, 1, None),
    )
    got = {r.category: r.gross_revenue for r in marts.category_gross_revenue(lines).collect()}
    assert got == {"x": Decimal("3.75"), None: Decimal("7.00"), "y": None}


def test_recent_sales_order_by_day_then_revenue_then_category(spark):
    five, rows = Decimal("5.00"), []
    for day, category, net in [
        (DAY, None, five), (DAY, "b", five), (DAY, "z", None), (DAY, "a", five),
        (DAY - dt.timedelta(1), "c", Decimal("100.00")), (DAY - dt.timedelta(2), "c", five),
    ]:
        rows.append((day, category, 1, 1, net, net))
    got = reports.recent_category_sales(spark.createDataFrame(rows, FCT), 5).collect()
    assert [(r.rank, r.category) for r in got] == [(1, "a"), (2, "b"), (3, None), (4, "z"), (5, "c")]


def test_exports_write_text_times_and_plain_numbers(spark):
    customers = staging.stg_customers(
        spark.createDataFrame([(1, "Ana", "a@example.com", None, "2026-01-06T09:30:00.250000")], SHOP_CUSTOMERS)
    )
    dim = marts.dim_customers(customers, _orders(spark, (1, 1, "2026-03-01T09:00:00", "completed", 2.5)))
    row = export.customer_profiles_export(dim, "now").first()
    assert (row.registered_at, row.first_order_date, row.lifetime_spend) == ("2026-01-06 09:30:00.25", "2026-03-01 09:00:00", 2.5)
    none = dim.selectExpr(
        "* except (lifetime_spend, first_order_date)",
        "cast(null as decimal(38,2)) lifetime_spend",
        "cast(null as timestamp_ntz) first_order_date",
    )
    row = export.customer_profiles_export(none, "now").first()
    assert (row.lifetime_spend, row.first_order_date, row.synced_at) == (0.0, None, "now")

    fct = spark.createDataFrame([(DAY, None, 1, 2, Decimal("0.10"), None)], FCT)
    daily = export.daily_metrics_export(fct, "now")
    assert tuple(daily.first()) == ("2026-03-02", None, 1, 2, 0.1, None, "now")
    assert dict(daily.dtypes)["items_sold"] == "int"


def test_revenue_counts_for_the_country_at_order_time(spark):
    move = dt.datetime(2026, 3, 1, 12)
    history = spark.createDataFrame(
        [(1, "ES", dt.datetime(2026, 1, 1), move), (1, "FR", move, None)],
        f"customer_id bigint, country string, {VALID_FROM} timestamp_ntz, {VALID_TO} timestamp_ntz",
    )
    orders = _orders(
        spark,
        (1, 1, "2026-03-01T11:59:59", "completed", 10.0),
        (2, 1, "2026-03-01T12:00:00", "completed", 20.0),
        (3, 1, "2026-03-02T00:00:00", "returned", 40.0),
        (4, 2, "2026-03-02T00:00:00", "completed", 80.0),
    )
    joined = customer_history.country_at_order(orders, history)
    got = {tuple(r) for r in customer_history.revenue_by_country_at_order(joined).collect()}
    assert got == {("ES", 1, Decimal("10.00")), ("FR", 2, Decimal("20.00")), (None, 1, Decimal("80.00"))}


def test_quality_report_counts_each_kind_of_failure(spark):
    at = "2026-03-01T00:00:00"
    customers = staging.stg_customers(
        spark.createDataFrame([(1, "A", None, "ES", at), (None, "B", "b@example.com", "ES", at)], SHOP_CUSTOMERS)
    )
    orders = _orders(
        spark,
        (1, 1, at, "completed", 1.0), (1, 1, at, "lost", 1.0), (1, 1, at, None, 1.0),
        (2, 7, "2026-07-01T02:00:00", "completed", 1.0),
    )
    lines = _lines(spark, (1, 1, 1, "a", "c", 1.0, 0, 0.0), (2, 8, 1, "a", "c", 1.0, 1, 1.0), (3, None, 1, "a", "c", 1.0, 1, 1.0))
    two, one = Decimal("2.00"), Decimal("1.00")
    fct = spark.createDataFrame([(DAY, "above", 1, 1, one, two), (DAY, "equal", 1, 1, one, one)], FCT)
    assert [r.category for r in quality.check_net_le_gross(fct).collect()] == ["above"]

    relations = {"stg_customers": customers, "stg_orders": orders, "stg_order_items": lines, "fct_daily_sales": fct}
    relations["dim_customers"] = marts.dim_customers(customers, orders).where("false")
    report = quality.quality_report(relations, "2026-07-01 00:00:00").collect()
    assert len(report) == 29
    assert all(r.passed == (r.failures == 0) for r in report)
    assert {(r.relation, r.check_name): r.failures for r in report if not r.passed} == {
        ("stg_customers", "not_null_customer_id"): 1,
        ("stg_customers", "not_null_email"): 1,
        ("stg_orders", "unique_order_id"): 1,
        ("stg_orders", "not_null_status"): 1,
        ("stg_orders", "accepted_values_status"): 1,
        ("stg_orders", "no_future_orders"): 1,
        ("stg_orders", "relationships_customer_id"): 1,
        ("stg_order_items", "not_null_order_id"): 1,
        ("stg_order_items", "relationships_order_id"): 1,
        ("stg_order_items", "positive_item_amounts"): 1,
        ("fct_daily_sales", "net_le_gross"): 1,
    }
