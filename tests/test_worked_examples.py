"""Hand-built rows with results worked out by reading the model definitions."""

import datetime as dt
from decimal import Decimal

import pytest

from sparkmarts.functions.measures import metrics_by
from sparkmarts.plans import marts, metrics, quality, reports, staging
from sparkmarts.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDER_LINES, SHOP_ORDERS

LANDED = dt.datetime(2026, 4, 2)

# Invented customers, orders and lines for the tests.
CUSTOMERS = [
    (1, "Ana Ruiz", "Ana@Example.COM", "ES", "2026-01-05T08:00:00"),
    (2, "Bo Chen", "bo@example.com", "CN", "2026-01-06T09:30:00.250000"),
    (3, "Cy Okoro", "cy@example.com", None, "2026-01-07T10:00:00"),
]
ORDERS = [
    (1, 1, "2026-03-01T09:00:00", "completed", 204.97, LANDED),
    (2, 1, "2026-03-01T23:59:59.999999", "returned", 39.50, LANDED),
    (3, 2, "2026-03-03T00:00:00", "cancelled", 199.99, LANDED),
    (4, 1, "2026-04-01T12:00:00", "completed", 129.49, LANDED),
]
LINES = [
    (1, 1, 101, "Keyboard", "Electronics", 89.99, 2, 179.98),
    (2, 1, 103, "Hub", "Accessories", 24.99, 1, 24.99),
    (3, 2, 102, "Mouse", "Electronics", 39.50, 1, 39.50),
    (4, 3, 105, "Headphones", "Audio", 199.99, 1, 199.99),
    (5, 4, 101, "Keyboard", "Electronics", 89.99, 1, 89.99),
    (6, 4, 102, "Mouse", "Electronics", 39.50, 1, 39.50),
]


@pytest.fixture()
def shop(spark):
    customers = staging.stg_customers(spark.createDataFrame(CUSTOMERS, SHOP_CUSTOMERS))
    orders = staging.stg_orders(spark.createDataFrame(ORDERS, SHOP_ORDERS))
    items = staging.stg_order_items(spark.createDataFrame(LINES, SHOP_ORDER_LINES))
    return customers, orders, items


def test_staging_types_and_email(shop):
    customers, orders, items = shop
    row = customers.where("customer_id = 2").first()
    assert row.email == "bo@example.com"
    assert row.created_at == dt.datetime(2026, 1, 6, 9, 30, 0, 250000)
    assert customers.where("customer_id = 1").first().email == "ana@example.com"
    assert dict(orders.dtypes)["total_amount"] == "decimal(10,2)"
    assert dict(items.dtypes)["subtotal"] == "decimal(10,2)"


def test_dim_customers(shop):
    customers, orders, _ = shop
    got = {r.customer_id: r for r in marts.dim_customers(customers, orders).collect()}
    assert (got[1].total_orders, got[1].lifetime_spend) == (3, Decimal("334.46"))
    assert got[1].first_order_date == dt.datetime(2026, 3, 1, 9)
    assert got[1].most_recent_order_date == dt.datetime(2026, 4, 1, 12)
    assert (got[2].total_orders, got[2].lifetime_spend) == (1, Decimal("0.00"))
    assert (got[3].total_orders, got[3].lifetime_spend, got[3].first_order_date) == (0, Decimal("0.00"), None)


def test_fct_daily_sales(shop):
    _, orders, items = shop
    got = {(str(r.order_day), r.category): tuple(r)[2:] for r in marts.fct_daily_sales(orders, items).collect()}
    assert got == {
        ("2026-04-01", "Electronics"): (1, 2, Decimal("129.49"), Decimal("129.49")),
        ("2026-03-03", "Audio"): (1, 1, Decimal("199.99"), Decimal("0.00")),
        ("2026-03-01", "Accessories"): (1, 1, Decimal("24.99"), Decimal("24.99")),
        ("2026-03-01", "Electronics"): (2, 3, Decimal("219.48"), Decimal("179.98")),
    }


def test_kpis_trend_and_share(shop):
    customers, orders, items = shop
    dim = marts.dim_customers(customers, orders)
    fct = marts.fct_daily_sales(orders, items)
    kpi = reports.kpi_summary(dim).first()
    assert (kpi.total_customers, kpi.total_revenue, kpi.total_orders) == (3, Decimal("334.46"), 4)
    assert kpi.avg_customer_ltv == pytest.approx(111.486667, rel=1e-6)
    assert reports.active_days(fct).first().active_days == 3
    trend = {str(r.order_day): r.daily_orders for r in reports.daily_trend(fct, 6).collect()}
    assert trend["2026-03-01"] == 3
    share = {r.category: r for r in reports.category_share(reports.category_performance(fct)).collect()}
    assert share["Electronics"].pct_of_total == pytest.approx(92.53, abs=0.01)
    assert share["Accessories"].pct_of_total == pytest.approx(7.47, abs=0.01)
    assert [share[c].bar_length for c in ("Electronics", "Accessories", "Audio")] == [25, 2, 0]
    peak = reports.daily_trend_vs_peak(reports.daily_trend(fct, 6)).collect()
    assert max(r.ratio_to_peak for r in peak) == 1.0
    assert all(0 <= r.bar_length <= 20 for r in peak)


def test_share_with_zero_top_gives_zero(spark):
    perf = spark.createDataFrame(
        [("A", Decimal("0.00")), ("B", Decimal("0.00"))], "category string, net_revenue decimal(38,2)"
    )
    rows = reports.category_share(perf).collect()
    assert all(r.pct_of_total == 0.0 and r.ratio_to_top == 0.0 and r.bar_length == 0 for r in rows)


def test_kpi_on_empty_dimension(shop):
    customers, orders, _ = shop
    dim = marts.dim_customers(customers.where("false"), orders)
    kpi = reports.kpi_summary(dim).first()
    assert (kpi.total_customers, kpi.total_revenue, kpi.total_orders, kpi.avg_customer_ltv) == (
        0,
        Decimal("0.00"),
        0,
        0.0,
    )


def test_top_customers_tie_break(spark, shop):
    customers, orders, _ = shop
    top = reports.top_customers(marts.dim_customers(customers, orders), 5).collect()
    assert [r.customer_id for r in top] == [1, 2, 3]
    assert [r.rank for r in top] == [1, 2, 3]


def test_metrics_average_order_value(shop):
    _, orders, _ = shop
    m = metrics.measures_total(orders).first()
    assert m.order_gross_amount == Decimal("573.95")
    aov = metrics.average_order_value(orders).first()
    assert aov.average_order_value == pytest.approx(83.615)
    assert metrics_by(orders.where("false")).first().average_order_value is None


def test_daily_metrics_fill_gaps(spark, shop):
    _, orders, _ = shop
    filled = {str(r.date_day): r for r in metrics.daily_metrics_filled(spark, orders, "2026-03-01", "2026-03-04").collect()}
    assert len(filled) == 3
    gap = filled["2026-03-02"]
    assert (gap.total_orders, gap.net_sales_revenue, gap.average_order_value) == (0, Decimal("0.00"), None)
    assert filled["2026-03-01"].total_orders == 2


def test_time_spine_excludes_end(spark):
    from sparkmarts.operators.spine import time_spine

    assert time_spine(spark, "2026-01-01", "2027-01-01").count() == 365


def test_quality_cases(spark):
    now = "2026-07-01 00:00:00"
    orders = staging.stg_orders(
        spark.createDataFrame(
            [
                (1, 1, "2026-07-01T01:00:00", "pending", 1.0, LANDED),
                (2, 1, "2026-07-01T01:01:00", None, 1.0, LANDED),
                (3, 1, "2026-06-01T00:00:00", "Completed", 1.0, LANDED),
            ],
            SHOP_ORDERS,
        )
    )
    assert [r.order_id for r in quality.check_accepted_status(orders).collect()] == [1, 3]
    assert [r.order_id for r in quality.check_no_future_orders(orders, now).collect()] == [2]
    items = staging.stg_order_items(
        spark.createDataFrame(
            [
                (1, 1, 1, "a", "c", 1.0, 0, 0.0),
                (2, 1, 1, "a", "c", -1.0, 1, -1.0),
                (3, 1, 1, "a", "c", 1.0, 1, None),
            ],
            SHOP_ORDER_LINES,
        )
    )
    assert sorted(r.order_item_id for r in quality.check_positive_item_amounts(items).collect()) == [1, 2]


def test_unique_and_relationship_skip_null_keys(spark):
    from sparkmarts.operators.checks import check_relationship, check_unique

    df = spark.createDataFrame([(None,), (None,), (1,), (1,), (2,)], "k bigint")
    assert [tuple(r) for r in check_unique(df, ["k"]).collect()] == [(1, 2)]
    parent = spark.createDataFrame([(1,)], "p bigint")
    orphans = check_relationship(df, "k", parent, "p").collect()
    assert [r.k for r in orphans] == [2]


def test_order_totals_from_distinct_lines(spark):
    lines = staging.stg_order_items(
        spark.createDataFrame(
            [
                (1, 7, 1, "a", "c", 1.25, 3, None),
                (1, 7, 1, "a", "c", 1.25, 3, None),
                (2, 7, 1, "a", "c", -2.5, -1, 2.5),
            ],
            SHOP_ORDER_LINES,
        )
    )
    row = marts.order_totals(lines).first()
    assert (row.order_id, row.line_count, row.computed_total) == (7, 2, Decimal("6.25"))


def test_fct_keeps_null_category_and_null_subtotals(spark):
    orders = staging.stg_orders(
        spark.createDataFrame([(1, 1, "2026-03-01T00:00:00", "completed", 1.0, LANDED)], SHOP_ORDERS)
    )
    items = staging.stg_order_items(
        spark.createDataFrame([(1, 1, 1, "a", None, 1.0, 2, None)], SHOP_ORDER_LINES)
    )
    row = marts.fct_daily_sales(orders, items).first()
    assert row.category is None
    assert (row.total_orders, row.items_sold, row.gross_revenue, row.net_revenue) == (1, 2, None, None)


def test_metrics_sliced_by_grain_and_dimension(shop):
    _, orders, _ = shop
    got = {
        (str(r.metric_period), r.status): (r.total_orders, r.net_sales_revenue)
        for r in metrics.metrics_sliced(orders, ["status"], "month", "2026-03-01 00:00:00", "2026-04-01 00:00:00").collect()
    }
    assert got == {
        ("2026-03-01", "completed"): (1, Decimal("204.97")),
        ("2026-03-01", "returned"): (1, Decimal("0.00")),
        ("2026-03-01", "cancelled"): (1, Decimal("0.00")),
    }


def test_custom_assertions(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, None), (1, 5), (2, -1)], "id bigint, amount bigint")
    got = {
        (r.relation, r.check_name): r.failures
        for r in quality.assertion_failures(
            {"payments": df}, "2026-01-01 00:00:00",
            not_null={"payments": ["amount"]}, unique={"payments": "id"}, relationships=[],
            row_checks={"payments": {"positive_amount": F.col("amount") <= 0}},
        ).collect()
    }
    assert got == {
        ("payments", "not_null_amount"): 1,
        ("payments", "unique_id"): 1,
        ("payments", "positive_amount"): 1,
    }


def test_report_labels(spark):
    from sparkmarts.functions.scalars import date_label, text_label

    df = spark.createDataFrame([("DE", "2026-03-01 10:00:00"), ("", ""), (None, None)], "country string, at string")
    found = df.select(text_label("country"), date_label("at"), date_label(df.at.try_cast("timestamp_ntz"))).collect()
    assert [tuple(r) for r in found] == [("DE", "2026-03-01", "2026-03-01"), ("N/A", "-", "-"), ("N/A", "-", "-")]


def test_order_lines_spread_over_all_shuffle_tasks(spark):
    orders = spark.createDataFrame([(i, "2026-01-01", "completed") for i in range(50)], "order_id long, order_date string, status string")
    items = spark.createDataFrame([(i, "Toys", 1, 2) for i in range(50)], "order_id long, category string, quantity long, subtotal int")
    pairs = marts.order_line_pairs(orders.hint("merge"), items)
    assert pairs.count() == 50
    assert pairs.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_order_lines_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(marts, "LINES_PER_TASK", 5)
    orders = spark.createDataFrame([(i, "2026-01-01", "completed") for i in range(100)], "order_id long, order_date string, status string")
    items = spark.createDataFrame([(i, "Toys", 1, 2) for i in range(100)], "order_id long, category string, quantity long, subtotal int")
    pairs = marts.order_line_pairs(orders.hint("merge"), items)
    assert pairs.count() == 100
    assert pairs.rdd.getNumPartitions() == 20
