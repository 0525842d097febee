"""Runnable jobs: each takes a Spark session and the folder holding the raw
shop sources (``shop_customers.parquet``, ``shop_orders.parquet``,
``shop_order_lines.parquet``, ``order_change_log.parquet``,
``customer_extracts.parquet``) and returns a DataFrame.

Jobs that write (tables, lakes, histories, stream checkpoints) do so below a
fresh run folder of the session's shared checkpoint folder; see
``sparkmarts.workspace``.  Those that take a storage root, ``store``, keep
their tables and checkpoints there instead and continue from them on the next
call; the session's catalog must remember the tables between calls.  Run a job
from the command line with ``python -m sparkmarts <job> <source_dir>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.measures import metrics_by
from sparkmarts.functions.scalars import ts_literal
from sparkmarts.operators.history import history_problems
from sparkmarts.operators.merge import high_water_mark, upsert
from sparkmarts.operators.merge import incremental_rows as pick_incremental_rows
from sparkmarts.operators.merge import sync_columns as align_columns
from sparkmarts.plans import (
    baskets,
    cdc,
    cohorts,
    customer_history,
    customer_profile,
    daily_sales_runs,
    dashboard,
    export,
    incremental,
    marts,
    metrics,
    nightly,
    order_sketches,
    pipeline,
    quality,
    quarantine,
    reporting_history,
    reports,
    segments,
    staging,
)
from sparkmarts.sources.catalog import publish_table, publish_view, read_table
from sparkmarts.sources.files import read_lake, read_raw, source_path, text_slice, write_lake
from sparkmarts.streaming.cdc_stream import run_cdc_stream
from sparkmarts.streaming.incremental_stream import run_incremental_stream
from sparkmarts.streaming.order_flow_stream import run_order_flow_stream
from sparkmarts.workspace import Workspace

# The shipped data set's clock: "now" for the future-order check and the
# sync time stamped on exports.  Production runs pass their own clock.
DATASET_NOW = "2026-07-01 00:00:00"
SYNC_TIME = "2026-07-01 00:00:00"
# Operational databases were last synced with what was there before this time.
LAST_SYNC = "2026-06-01 00:00:00"
# Landing time that splits the orders into an initial load and a later batch.
SECOND_LOAD_FROM = "2026-01-01 00:00:00"
# Cutoffs of the monthly incremental replay: first days of each month.
REPLAY_FIRST_CUTOFF = "2025-02-01"
REPLAY_LAST_CUTOFF = "2026-08-01"
# Calendar of the daily metrics (end excluded) and the monthly window.
SPINE_START, SPINE_END = "2025-01-01", "2026-07-01"
WINDOW_START, WINDOW_END = "2025-07-01 00:00:00", "2026-07-01 00:00:00"
# The month read back from the lake.
LAKE_YEAR, LAKE_MONTH = 2026, 3
# The nightly runs shown, one each midnight.
NIGHTS = tuple(f"2026-{day} 00:00:00" for day in ("05-30", "05-31", "06-01", "06-02", "06-03", "06-04", "06-05"))
# The first month start at which every landed order is known.
LAST_REPORT = "2026-09-01"
TREND_DAYS = 6
TOP_CUSTOMERS = 5
RECENT_ROWS = 6


# ---------------------------------------------------------------- inputs


def _staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(read_raw(spark, source_dir, "shop_customers")),
        "stg_orders": staging.stg_orders(read_raw(spark, source_dir, "shop_orders")),
        "stg_order_items": staging.stg_order_items(read_raw(spark, source_dir, "shop_order_lines")),
    }


def _warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    rel = _staged(spark, source_dir)
    rel["dim_customers"] = marts.dim_customers(rel["stg_customers"], rel["stg_orders"])
    rel["fct_daily_sales"] = marts.fct_daily_sales(rel["stg_orders"], rel["stg_order_items"])
    return rel


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = _staged(spark, source_dir)
    return marts.dim_customers(rel["stg_customers"], rel["stg_orders"])


def _fct(spark: SparkSession, source_dir: str) -> DataFrame:
    rel = _staged(spark, source_dir)
    return marts.fct_daily_sales(rel["stg_orders"], rel["stg_order_items"])


def _orders(spark: SparkSession, source_dir: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Staged orders; with bounds, files without orders of those days may be skipped."""
    return staging.stg_orders(text_slice(read_raw(spark, source_dir, "shop_orders"), "order_date", since, until))


def _orders_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_orders_landed(read_raw(spark, source_dir, "shop_orders"))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_order_items(read_raw(spark, source_dir, "shop_order_lines"))


# ---------------------------------------------------------------- staging


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer export, published as view ``stg_customers``."""
    return publish_view(staging.stg_customers(read_raw(spark, source_dir, "shop_customers")), "stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders, published as view ``stg_orders``."""
    return publish_view(_orders(spark, source_dir), "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines, published as view ``stg_order_items``."""
    return publish_view(_lines(spark, source_dir), "stg_order_items")


# ---------------------------------------------------------------- marts


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, published as table ``marts.dim_customers``."""
    ws = Workspace.for_run(spark, "dim_customers")
    return publish_table(_dim(spark, source_dir), "marts.dim_customers", ws.path("warehouse"))


def fct_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales fact, published as table ``marts.fct_daily_sales``."""
    ws = Workspace.for_run(spark, "fct_daily_sales")
    return publish_table(marts.fct_storage_order(_fct(spark, source_dir)), "marts.fct_daily_sales", ws.path("warehouse"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's total recomputed from its distinct lines."""
    return marts.order_totals(_lines(spark, source_dir))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored total differs from their lines' subtotals."""
    return marts.order_total_reconciliation(_orders(spark, source_dir), _lines(spark, source_dir))


def category_gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per category straight from the order lines."""
    return marts.category_gross_revenue(_lines(spark, source_dir))


def fct_daily_sales_incremental(
    spark: SparkSession, source_dir: str, runs: Sequence[str] | None = None, store: str | None = None
) -> DataFrame:
    """The daily sales fact after a run each month start (or at each time of
    ``runs``), with the run that last changed each row.  The last run sees every
    landed order.  With a storage root, the runs continue the table stored there."""
    runs = runs or incremental.monthly_cutoffs(REPLAY_FIRST_CUTOFF, LAST_REPORT)
    ws = Workspace.for_run(spark, "daily_sales_runs", store)
    table = daily_sales_runs.daily_sales_table(spark, source_dir, runs[-1])
    recorded = nightly.NightlyRuns(spark, [table], ws.root, ws.database(spark))
    for until in runs:
        recorded.run(until)
    return recorded.table(table).read().select(*daily_sales_runs.COLUMNS)


def approx_daily_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact with sketched distinct order counts."""
    return marts.approx_daily_category_orders(_orders(spark, source_dir), _lines(spark, source_dir))


def approx_category_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct orders per category over the whole history."""
    return marts.approx_category_orders(_orders(spark, source_dir), _lines(spark, source_dir))


def daily_category_order_sketches(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Stores a distinct-order sketch for each day and category, and answers
    each month from the stored sketches.  With a storage root, the orders are
    added to the sketches stored there."""
    ws = Workspace.for_run(spark, "order_sketches", store)
    sketches = marts.daily_category_sketches(_orders(spark, source_dir), _lines(spark, source_dir))
    table = order_sketches.add_sketches(spark, f"{ws.database(spark)}.order_sketches", sketches, ws.path("tables"))
    return order_sketches.orders_by_month(table.read())


# ---------------------------------------------------------------- reports


def sales_dashboard(spark: SparkSession, database: str = "marts") -> DataFrame:
    """All panels of the sales dashboard from the marts published last."""
    dim, fct = (read_table(spark, f"{database}.{name}") for name in ("dim_customers", "fct_daily_sales"))
    return dashboard.sales_dashboard(dim, fct, TOP_CUSTOMERS, TREND_DAYS)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each month's cohort come back in later months."""
    return cohorts.customer_cohort_retention(incremental.full_reload(_orders_landed(spark, source_dir)))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buying customer's scores for how recently, how often and for how
    much they bought."""
    ws = Workspace.for_run(spark, "customer_rfm_scores")
    buyers = segments.buying_customers(incremental.full_reload(_orders_landed(spark, source_dir)))
    return segments.customer_rfm_scores(publish_table(buyers, f"{ws.database(spark)}.buyers", ws.path("tables")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return baskets.products_bought_together(_lines(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline numbers: customers, completed revenue, orders and mean lifetime spend."""
    return reports.kpi_summary(_dim(spark, source_dir))


def active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct days with sales in the daily fact."""
    return reports.active_days(_fct(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category orders, units, net and gross revenue over all days."""
    return reports.category_performance(_fct(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of net revenue and its ratio to the best category, with a bar length."""
    return reports.category_share(reports.category_performance(_fct(spark, source_dir)))


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and completed revenue of the latest days with sales."""
    return reports.daily_trend(_fct(spark, source_dir), TREND_DAYS)


def daily_trend_vs_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend days relative to the best of them, with a bar length."""
    return reports.daily_trend_vs_peak(reports.daily_trend(_fct(spark, source_dir), TREND_DAYS))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers with the highest completed spend, ranked."""
    return reports.top_customers(_dim(spark, source_dir), TOP_CUSTOMERS)


def top_customers_brief(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top customers without their order dates (the build's sample)."""
    return reports.top_customers_brief(_dim(spark, source_dir), TOP_CUSTOMERS)


def recent_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest day-and-category rows of the fact, best net revenue first within a day."""
    return reports.recent_category_sales(_fct(spark, source_dir), RECENT_ROWS)


def sales_as_reported(spark: SparkSession, source_dir: str, last_report: str = LAST_REPORT) -> DataFrame:
    """What each month's sales looked like at every later month start."""
    return reporting_history.sales_as_reported(_orders_landed(spark, source_dir), last_report)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest details with all landed and live orders."""
    orders = incremental.full_reload(_orders_landed(spark, source_dir))
    log, extracts = (read_raw(spark, source_dir, name) for name in ("order_change_log", "customer_extracts"))
    return customer_profile.customer_360(orders, log, extracts)


# ---------------------------------------------------------------- metrics


def order_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count, gross amount and completed amount over all staged orders."""
    return metrics.measures_total(_orders(spark, source_dir))


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue over the count of all orders."""
    return metrics.average_order_value(_orders(spark, source_dir))


def simple_metrics_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order metrics per order day (days without orders absent)."""
    return metrics.metrics_over_time(_orders(spark, source_dir), "day", period_col="metric_day")


def metrics_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order metrics per exact status value."""
    return metrics.metrics_by_dimension(_orders(spark, source_dir), "status")


def metrics_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order metrics per customer id present in the orders."""
    return metrics.metrics_by_dimension(_orders(spark, source_dir), "customer_id")


def metrics_window_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order metrics per calendar month of the reporting window."""
    return metrics.metrics_over_time(
        _orders(spark, source_dir, WINDOW_START, WINDOW_END), "month", WINDOW_START, WINDOW_END, period_col="metric_month"
    )


def daily_metrics_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order metrics for every day of the calendar, empty days filled."""
    return metrics.daily_metrics_filled(spark, _orders(spark, source_dir, SPINE_START, SPINE_END), SPINE_START, SPINE_END)


# ---------------------------------------------------------------- lake


def _write_orders_lake(spark: SparkSession, source_dir: str, ws: Workspace) -> str:
    root = ws.path("lake", "orders")
    write_lake(read_raw(spark, source_dir, "shop_orders"), root, "order_date", sort_col="order_id")
    return root


def _orders_lake(spark: SparkSession, source_dir: str, store: str | None) -> DataFrame:
    """Staged orders of the lake that ``orders_lake_write`` keeps below
    ``store``; without one, of a lake written for this call."""
    ws = Workspace.for_run(spark, "orders_lake", store)
    root = ws.path("lake", "orders") if store else _write_orders_lake(spark, source_dir, ws)
    return staging.stg_lake_orders(read_lake(spark, root))


def orders_lake_write(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Writes the raw orders into a year/month lake and reports the rows
    stored per partition."""
    ws = Workspace.for_run(spark, "orders_lake", store)
    lake = read_lake(spark, _write_orders_lake(spark, source_dir, ws))
    return lake.groupBy(
        F.col("year").cast("int").alias("order_year"), F.col("month").cast("int").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def stg_lake_orders(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Staged orders read back from the lake, partition values as columns."""
    return _orders_lake(spark, source_dir, store)


def read_lake_month(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """One month of staged lake orders; only that month's folder is read."""
    lake = _orders_lake(spark, source_dir, store)
    return lake.where((F.col("order_year") == LAKE_YEAR) & (F.col("order_month") == LAKE_MONTH))


def lake_partitions(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The (year, month) partitions present in the orders lake."""
    lake = _orders_lake(spark, source_dir, store)
    return lake.select("order_year", "order_month").distinct()


def monthly_metrics_from_lake(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Order metrics per lake partition."""
    lake = _orders_lake(spark, source_dir, store)
    return metrics_by(lake, "order_year", "order_month")


# ---------------------------------------------------------------- quality


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values in the staged relations and the customer dimension."""
    return quality.unique_violations(_warehouse(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return quality.not_null_counts(_warehouse(spark, source_dir))


def check_accepted_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose status is not an accepted value."""
    return quality.check_accepted_status(_orders(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without a customer and order lines without an order."""
    return quality.orphan_rows(_staged(spark, source_dir))


def check_net_le_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose completed revenue exceeds their gross revenue."""
    return quality.check_net_le_gross(_fct(spark, source_dir))


def check_no_future_orders(spark: SparkSession, source_dir: str, now: str = DATASET_NOW) -> DataFrame:
    """Orders dated more than an hour after the data set's clock."""
    return quality.check_no_future_orders(_orders(spark, source_dir, since=now), now)


def check_positive_item_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a price, subtotal or quantity of zero or less."""
    return quality.check_positive_item_amounts(_lines(spark, source_dir))


def quality_report(spark: SparkSession, source_dir: str, now: str = DATASET_NOW) -> DataFrame:
    """Every declared assertion with its failure count and whether it passed."""
    return quality.quality_report(_warehouse(spark, source_dir), now)


# ---------------------------------------------------------------- builds


def refresh_warehouse(spark: SparkSession, source_dir: str, now: str = DATASET_NOW) -> DataFrame:
    """The checked build; see ``plans.pipeline.refresh_warehouse``."""
    ws = Workspace.for_run(spark, "refresh_warehouse")
    return pipeline.refresh_warehouse(spark, source_dir, now, ws.path("warehouse"))


def refresh_with_quarantine(spark: SparkSession, source_dir: str, now: str = DATASET_NOW) -> DataFrame:
    """Publishes the marts from the rows that pass every check, and reports the
    rows set aside; see ``plans.quarantine``."""
    ws = Workspace.for_run(spark, "refresh_with_quarantine")
    rows, _ = quarantine.refresh_with_quarantine(spark, source_dir, now, ws.path("warehouse"), ws.database(spark))
    return rows.groupBy("relation", "row_key", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def daily_build(spark: SparkSession, source_dir: str, now: str = DATASET_NOW, store: str | None = None) -> DataFrame:
    """The scheduled daily build; see ``plans.pipeline.daily_build``."""
    ws = Workspace.for_run(spark, "daily_build", store)
    return pipeline.daily_build(spark, source_dir, now, ws.path("warehouse"), ws.database(spark))


def nightly_builds(
    spark: SparkSession, source_dir: str, nights: Sequence[str] = NIGHTS, store: str | None = None
) -> DataFrame:
    """Nightly runs over four stored tables, one line for each run and table.
    With a storage root they continue from the tables stored there; see
    ``plans.nightly``."""
    ws = Workspace.for_run(spark, "nightly_builds", store)
    runs = nightly.NightlyRuns(spark, nightly.shop_tables(spark, source_dir), ws.root, ws.database(spark))
    lines = [line for night in nights for line in runs.run(night)]
    return spark.createDataFrame(lines, nightly.RECORD.split(", step")[0])


def run_elt(spark: SparkSession, source_dir: str) -> DataFrame:
    """The direct build without checks; see ``plans.pipeline.run_elt``."""
    ws = Workspace.for_run(spark, "run_elt")
    return pipeline.run_elt(spark, source_dir, ws.path("warehouse"))


# ---------------------------------------------------------------- change data


def cdc_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order state from the change log, published as view
    ``stg_orders_cdc_current``."""
    log = read_raw(spark, source_dir, "order_change_log")
    return publish_view(cdc.cdc_current_state(log), "stg_orders_cdc_current")


def cdc_current_orders_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order state without orders whose latest event is a delete."""
    return cdc.cdc_current_state(read_raw(spark, source_dir, "order_change_log"), drop_deletes=True)


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which status each order had from when to when."""
    return cdc.order_status_history(read_raw(spark, source_dir, "order_change_log"))


def _stream_glob(source_dir: str, name: str) -> str:
    # A file source watches a folder or a glob; the glob takes the table's
    # file and any later files landed beside it under the same stem.
    return source_path(source_dir, name)[: -len(".parquet")] + "*.parquet"


def cdc_current_orders_stream(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The change log consumed as a stream into a current-state table."""
    ws = Workspace.for_run(spark, "cdc_stream", store)
    table = f"{ws.database(spark)}.orders_cdc_current"
    return run_cdc_stream(
        spark,
        _stream_glob(source_dir, "order_change_log"),
        table,
        ws.path("checkpoint"),
        ws.path("tables"),
        changes_path=ws.path("changes"),
    )


def order_flow_stream(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The change log consumed as a stream into a table of order traffic by hour."""
    ws = Workspace.for_run(spark, "order_flow", store)
    return run_order_flow_stream(
        spark,
        _stream_glob(source_dir, "order_change_log"),
        f"{ws.database(spark)}.order_flow",
        ws.path("checkpoint"),
        ws.path("tables"),
        changes_path=ws.path("changes"),
    )


# ---------------------------------------------------------------- incremental


def incremental_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows after the high-water mark of the rows landed before the split."""
    target = incremental.landed_before(_orders_landed(spark, source_dir), SECOND_LOAD_FROM)
    # The mark's day as text lets the scan skip files, as text_slice does for fixed bounds.
    since = F.date_format(high_water_mark(target, "order_date"), "yyyy-MM-dd")
    source = staging.stg_orders_landed(read_raw(spark, source_dir, "shop_orders").where(F.col("order_date") >= since))
    return pick_incremental_rows(source, target, "order_date").select(*staging.STG_ORDERS_COLUMNS)


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The initial load merged with the later batch.  The merged months are
    written to new folders before readers switch to them."""
    ws = Workspace.for_run(spark, "upsert_orders")
    rows = _orders_landed(spark, source_dir)
    split = ts_literal(SECOND_LOAD_FROM)
    target = incremental.latest_landing(rows.where(F.col("landed_at") < split))
    batch = incremental.latest_landing(rows.where(F.col("landed_at") >= split))
    cols = staging.STG_ORDERS_COLUMNS
    store = incremental.orders_table(spark, f"{ws.database(spark)}.orders", ws.path("tables"))
    store.replace(target.select(*cols))
    return store.merge(batch.select(*cols), lambda rows, increment: upsert(rows, increment, incremental.KEY))


def sync_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored orders table of an older schema (amount as double, a channel
    column, no status) brought to the staged orders schema."""
    ws = Workspace.for_run(spark, "sync_columns")
    rows = incremental.latest_landing(incremental.landed_before(_orders_landed(spark, source_dir), SECOND_LOAD_FROM))
    old = rows.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.lit(None).cast("string").alias("channel"),
    )
    stored = publish_table(old, f"{ws.database(spark)}.orders", ws.path("tables"))
    return align_columns(stored, _orders(spark, source_dir).schema)


def orders_incremental_load(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Two incremental runs: the rows landed before the split, then all.
    With a storage root, one run that continues the table stored there."""
    ws = Workspace.for_run(spark, "orders_incremental", store)
    table = f"{ws.database(spark)}.fct_orders_incremental"
    rows = _orders_landed(spark, source_dir)
    if not store:
        incremental.run_incremental(spark, table, incremental.landed_before(rows, SECOND_LOAD_FROM), ws.path("tables"))
    return incremental.run_incremental(spark, table, rows, ws.path("tables"))


def _monthly_replay(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    table = f"{ws.database(spark)}.fct_orders_incremental"
    cutoffs = incremental.monthly_cutoffs(REPLAY_FIRST_CUTOFF, REPLAY_LAST_CUTOFF)
    return incremental.replay_runs(spark, table, _orders_landed(spark, source_dir), cutoffs, ws.path("tables"))


def orders_incremental_monthly_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental load run once a month; the table it ends with."""
    return _monthly_replay(spark, source_dir, Workspace.for_run(spark, "orders_replay"))


def incremental_gap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders the monthly incremental load lost or left stale."""
    # The replay's final table, computed in one plan rather than by 19
    # persisted runs (the same rows; see incremental.replay_in_one_pass).
    rows = _orders_landed(spark, source_dir)
    replayed = incremental.replay_in_one_pass(rows, incremental.monthly_cutoffs(REPLAY_FIRST_CUTOFF, REPLAY_LAST_CUTOFF))
    return incremental.gap_audit(incremental.full_reload(rows), replayed)


def incremental_load_audit_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Orders where the stored incremental table ``table`` differs from a full
    reload.  Only reads that table."""
    ws = Workspace.for_run(spark, "orders_audit")
    full = incremental.full_reload(_orders_landed(spark, source_dir))
    full = publish_table(full, f"{ws.database(spark)}.full_reload", ws.path("tables"))
    return incremental.stored_audit(full, read_table(spark, table))


def incremental_load_stream(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The landing table consumed as a stream into the keyed orders table."""
    ws = Workspace.for_run(spark, "orders_stream", store)
    table = f"{ws.database(spark)}.orders"
    return run_incremental_stream(
        spark, _stream_glob(source_dir, "shop_orders"), table, ws.path("checkpoint"), ws.path("tables")
    )


# ---------------------------------------------------------------- history


def _history(spark: SparkSession, source_dir: str, runs: int | None = None) -> DataFrame:
    ws = Workspace.for_run(spark, "customers_snapshot")
    table = f"{ws.database(spark)}.customers_snapshot"
    extracts = read_raw(spark, source_dir, "customer_extracts")
    return customer_history.build_history(spark, table, extracts, ws.path("tables"), runs)


def _history_in_one_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    # The snapshot history as an input: the same rows as the persisted runs,
    # built by one window pass over all extracts.
    return customer_history.history_from_extracts(read_raw(spark, source_dir, "customer_extracts"))


def customers_snapshot(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Type 2 customer history over every monthly extract.  With a storage
    root, only extracts newer than the history stored there are applied."""
    if not store:
        return _history(spark, source_dir)
    ws = Workspace.for_run(spark, "customers_snapshot", store)
    extracts = read_raw(spark, source_dir, "customer_extracts")
    return customer_history.continue_history(
        spark, f"{ws.database(spark)}.customers_snapshot", extracts, ws.path("tables")
    )


def customers_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds the customer history from all retained extracts in one pass
    (for a new or lost history table) and publishes it partitioned like the
    snapshot runs keep it.  Equal to applying the extracts one by one."""
    ws = Workspace.for_run(spark, "customers_history_backfill")
    store = customer_history.history_table(spark, f"{ws.database(spark)}.customers_snapshot", ws.path("tables"))
    return store.replace(_history_in_one_pass(spark, source_dir))


def customers_history_audit_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Versions where the stored customer history ``table`` differs from one
    rebuilt from all extracts.  Only reads that table."""
    ws = Workspace.for_run(spark, "history_audit")
    rebuilt = publish_table(_history_in_one_pass(spark, source_dir), f"{ws.database(spark)}.rebuilt", ws.path("tables"))
    return customer_history.stored_history_audit(rebuilt, read_table(spark, table))


def scd2_snapshot_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after the first two extracts."""
    return _history(spark, source_dir, runs=2)


def point_in_time_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its customer's country at the order time."""
    joined = customer_history.country_at_order(_orders(spark, source_dir), _history_in_one_pass(spark, source_dir))
    return joined.select("order_id", "customer_id", "order_date", "country_at_order")


def revenue_by_country_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and completed revenue by country at order time."""
    joined = customer_history.country_at_order(_orders(spark, source_dir), _history_in_one_pass(spark, source_dir))
    return customer_history.revenue_by_country_at_order(joined)


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose history breaks the open-version or overlap rule."""
    return history_problems(_history_in_one_pass(spark, source_dir), customer_history.KEY)


# ---------------------------------------------------------------- exports


def customer_profiles_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension in portable types, stamped with the sync time."""
    return export.customer_profiles_export(_dim(spark, source_dir), SYNC_TIME)


def daily_metrics_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact in portable types, stamped with the sync time."""
    return export.daily_metrics_export(_fct(spark, source_dir), SYNC_TIME)


def reverse_etl_changes(spark: SparkSession, source_dir: str, since: str = LAST_SYNC) -> DataFrame:
    """What changed in both exports since the last sync.  The changed rows, with
    all export columns, are stored as tables named like their targets; rows in
    conflict are reported, but not stored."""
    ws = Workspace.for_run(spark, "reverse_etl_changes")
    now = _staged(spark, source_dir)
    then = now | {
        "stg_customers": now["stg_customers"].where(F.col("created_at") < ts_literal(since)),
        "stg_orders": incremental.landed_before(_orders_landed(spark, source_dir), since).drop("landed_at"),
    }
    profiles, daily = (
        [build(marts_of(rel), SYNC_TIME) for rel in (then, now)]
        for build, marts_of in (
            (export.customer_profiles_export, lambda rel: marts.dim_customers(rel["stg_customers"], rel["stg_orders"])),
            (export.daily_metrics_export, lambda rel: marts.fct_daily_sales(rel["stg_orders"], rel["stg_order_items"])),
        )
    )
    found = {
        export.CUSTOMER_PROFILES_TABLE: export.changed_rows(*profiles, export.CUSTOMER_PROFILES_KEY, SYNC_TIME),
        export.DAILY_METRICS_TABLE: export.changed_rows(*daily, export.DAILY_METRICS_KEY, SYNC_TIME),
    }
    stored = {}
    for target, changes in found.items():
        changes = publish_table(changes, f"{ws.database(spark)}.all_changes_{target}", ws.path("tables"))
        publish_table(changes.where("change <> 'conflict'"), f"{ws.database(spark)}.{target}", ws.path("tables"))
        stored[target] = changes
    return export.change_summary(*stored.values())
