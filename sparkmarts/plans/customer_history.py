"""Type 2 customer history from the monthly customer extracts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import completed_only, total, ts_literal
from sparkmarts.operators.audit import compare_stored
from sparkmarts.operators.history import (
    VALID_FROM,
    VALID_TO,
    point_in_time_join,
    scd2_from_snapshots,
    scd2_snapshot,
    scd2_step,
)
from sparkmarts.operators.latest import one_row_per_key
from sparkmarts.plans.staging import stg_customer_extract
from sparkmarts.sources.files import time_slice
from sparkmarts.sources.partitioned import PART, PartitionedTable

KEY = ["customer_id"]
WATCHED = ["customer_name", "email", "country"]
OPEN = "open"
HISTORY_COLUMNS = ["customer_id", "customer_name", "email", "country", "created_at", "valid_from", "valid_to"]


def extract_times(extracts: DataFrame) -> list:
    """The distinct extract times, oldest first.  One value per extract run
    (monthly), so the list is small whatever the size of the extracts."""
    rows = extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()
    return [r[0] for r in rows]


def staged_extract(extracts: DataFrame, at) -> DataFrame:
    """The extract taken at ``at``, staged, one row per customer (identical
    repeats collapse; two different rows for one customer fail the run)."""
    one = time_slice(extracts, "extracted_at", str(at), str(at + timedelta(microseconds=1)))
    staged = stg_customer_extract(one).drop("extracted_at")
    return one_row_per_key(staged, KEY)


def closing_month() -> Column:
    """``open`` for open versions, else the month in which a version closed."""
    return F.when(F.col(VALID_TO).isNull(), F.lit(OPEN)).otherwise(F.date_format(VALID_TO, "yyyy-MM"))


def history_table(spark: SparkSession, table: str, location_root: str) -> PartitionedTable:
    """The history table ``table``: open versions in partition ``open``,
    closed ones under the month they closed.  A snapshot run only changes the
    open versions and adds closures in its own month, so it rewrites exactly
    those two partitions; older closed versions are never read again."""
    return PartitionedTable(spark, table, location_root, closing_month(), KEY, keys_move=False)  # runs rewrite whole partitions


def snapshot_run(spark: SparkSession, table: str, extracts: DataFrame, at, location_root: str) -> DataFrame:
    """Applies the extract taken at ``at`` to history table ``table`` and
    publishes the new history.  Rerunning an extract changes nothing."""
    store = history_table(spark, table, location_root)
    as_of = ts_literal(at)
    current = staged_extract(extracts, at)
    if not store.exists():
        return store.replace(scd2_snapshot(None, current, KEY, WATCHED, as_of).select(*HISTORY_COLUMNS))
    stored = store.read_partitioned()
    open_versions = stored.where(F.col(PART) == OPEN).drop(PART)
    # A run may not open or close versions before the newest version it
    # builds on (always an open one).  The guard is part of every new time
    # stamp, so it costs no extra pass and fires only when a key changes.
    newest = open_versions.select(F.max(VALID_FROM)).scalar()
    as_of = F.when(newest.isNull() | (as_of >= newest), as_of).otherwise(
        F.raise_error(F.lit(f"extract at {at} is older than the history"))
    )
    month = str(at)[:7]
    closed_this_month = stored.where(F.col(PART) == month).drop(PART).select(*HISTORY_COLUMNS)
    changed = scd2_step(open_versions.drop(VALID_TO), current, KEY, WATCHED, as_of)
    contents = closed_this_month.unionByName(changed.select(*HISTORY_COLUMNS))
    return store.rewrite(contents.withColumn(PART, store.partition), [OPEN, month])


def history_from_extracts(extracts: DataFrame) -> DataFrame:
    """The same history as applying every extract in turn, built in one pass:
    a version starts where a customer's watched values differ from its
    previous extract row.  Used where the history is only an input."""
    staged = stg_customer_extract(extracts)
    rows = one_row_per_key(staged, [*KEY, "extracted_at"])
    return scd2_from_snapshots(rows, KEY, WATCHED, "extracted_at").select(*HISTORY_COLUMNS)


def changed_versions(open_versions: DataFrame, extracts: DataFrame) -> DataFrame:
    """The versions that later extracts close or open, from the open versions of
    a history.  An open version counts as its customer's extract of the time it
    began, so any number of extracts is applied in one pass."""
    staged = one_row_per_key(stg_customer_extract(extracts), [*KEY, "extracted_at"])
    versions = open_versions.drop(VALID_TO).withColumnRenamed(VALID_FROM, "extracted_at")
    rows = versions.withColumn("_stored", F.lit(True)).unionByName(staged.withColumn("_stored", F.lit(False)))
    history = scd2_from_snapshots(rows, KEY, WATCHED, "extracted_at")
    return history.where(F.col(VALID_TO).isNotNull() | ~F.col("_stored")).select(*HISTORY_COLUMNS)


def build_history(
    spark: SparkSession, table: str, extracts: DataFrame, location_root: str, runs: int | None = None
) -> DataFrame:
    """Applies the extracts in time order (the first ``runs`` of them when
    given), one persisted snapshot run each."""
    times = extract_times(extracts)
    if runs is not None:
        times = times[:runs]
    result = None
    for at in times:
        result = snapshot_run(spark, table, extracts, at, location_root)
    return result


def continue_history(spark: SparkSession, table: str, extracts: DataFrame, location_root: str) -> DataFrame:
    """Brings history table ``table`` up to date: applies every extract newer
    than it, or backfills all of them in one pass when there is no table yet
    (the same rows as applying them one by one)."""
    store = history_table(spark, table, location_root)
    if not store.exists():
        return store.replace(history_from_extracts(extracts))
    history = store.read()
    newest = history.agg(F.max(VALID_FROM)).first()[0]
    for at in extract_times(extracts if newest is None else extracts.where(F.col("extracted_at") > ts_literal(newest))):
        history = snapshot_run(spark, table, extracts, at, location_root)
    return history


def stored_history_audit(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions where a stored history differs from one rebuilt from all
    extracts: ``repeated`` (stored more than once), ``missing`` (only rebuilt),
    ``extra`` (only stored) or ``changed`` (any other column differs, NULL equals
    NULL).  ``rebuilt`` should be stored too; see ``compare_stored``."""
    problem = (
        F.when(F.col("_rows") > 1, "repeated")
        .when(F.col("_stored").isNull(), "missing")
        .when(F.col("_full").isNull(), "extra")
        .when(~F.col("_full").eqNullSafe(F.col("_stored")), "changed")
    )
    month = F.date_format(VALID_FROM, "yyyy-MM")
    rows = compare_stored(rebuilt.select(*HISTORY_COLUMNS), stored, [*KEY, VALID_FROM], month).select(
        *KEY,
        VALID_FROM,
        problem.alias("problem"),
        F.when(F.col("_rows") == 1, F.col(f"_stored.{VALID_TO}")).alias("valid_to_stored"),
        F.col(f"_full.{VALID_TO}").alias("valid_to_rebuilt"),
    )
    return rows.where(F.col("problem").isNotNull())


def country_at_order(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each staged order row with the customer's country as it was at the
    order time (NULL when no version matches)."""
    return point_in_time_join(orders, history, KEY, "order_date", {"country": "country_at_order"})


def revenue_by_country_at_order(orders_with_country: DataFrame) -> DataFrame:
    """Order rows and completed revenue per country at order time; text
    compares exactly and NULL is its own row."""
    return orders_with_country.groupBy("country_at_order").agg(
        F.count(F.lit(1)).alias("order_count"),
        total(F.coalesce(F.sum(completed_only("total_amount")), F.lit(0))).alias("net_sales_revenue"),
    )
