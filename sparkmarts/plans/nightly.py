"""Nightly runs that bring stored tables up to date, each from where the last ended.

A run at time ``t`` takes what became known since the run before it and before
``t``.  For each table it first writes the rows that are new or differ, then
notes them in a run record, merges them by key, and notes that this is done.
The record makes a broken run repeatable: a table that is done is left alone,
and one with noted rows merges the same rows again, which gives the same table
however far the first attempt came.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.merge import incremental_rows, upsert
from sparkmarts.plans import cdc, customer_history, incremental, staging
from sparkmarts.sources.files import read_raw, time_slice
from sparkmarts.sources.partitioned import PartitionedTable

PLANNED, DONE = "planned", "done"
RECORD = (
    "run_at timestamp_ntz, table_name string, rows_added bigint, rows_changed bigint, rows_total bigint, "
    "step string, path string"
)
LINE = ["run_at", "table_name", "rows_added", "rows_changed", "rows_total"]


@dataclass
class NightlyTable:
    """A stored table, and ``rows(store, since, until)``: what a run may have to
    change in it.  ``since`` is None on the first run."""

    name: str
    keys: Sequence[str]
    partition: Column
    rows: Callable[[PartitionedTable, str | None, str], DataFrame]
    keys_move: bool = True


@dataclass
class NightlyRuns:
    """All nightly runs over one storage root and catalog database."""

    spark: SparkSession
    tables: Sequence[NightlyTable]
    root: str
    database: str
    record: str = field(init=False)

    def __post_init__(self) -> None:
        self.record = f"{self.root}/run_record"
        self.spark.createDataFrame([], RECORD).write.mode("ignore").parquet(self.record)

    def table(self, table: NightlyTable) -> PartitionedTable:
        name = f"{self.database}.{table.name}"
        return PartitionedTable(self.spark, name, f"{self.root}/tables", table.partition, table.keys, table.keys_move)

    def run(self, until: str) -> list[tuple]:
        """The run at ``until``: a line for each table with the rows added,
        changed and held.  Repeating the latest run returns its lines."""
        # One or two rows for each table and night.
        record = self.spark.read.schema(RECORD).parquet(self.record).collect()
        record = [r.asDict() for r in record]
        at = datetime.fromisoformat(until)
        if any(r["run_at"] > at for r in record):
            raise ValueError(f"a run later than {until} is on record")
        return [self._run_table(table, until, at, [r for r in record if r["table_name"] == table.name]) for table in self.tables]

    def _run_table(self, table: NightlyTable, until: str, at: datetime, record: list[dict]) -> tuple:
        now = {r["step"]: r for r in record if r["run_at"] == at}
        if DONE in now:
            return tuple(now[DONE][c] for c in LINE)
        store = self.table(table)
        if PLANNED not in now:
            before = max((r for r in record if r["step"] == DONE), key=lambda r: r["run_at"], default=None)
            now[PLANNED] = self._plan(table, store, before, until, at)
        noted = now[PLANNED]
        changes = self.spark.read.parquet(noted["path"]).drop("_new")
        if not store.exists():
            store.replace(changes)
        elif noted["rows_added"] or noted["rows_changed"]:
            store.merge(changes, lambda stored, batch: upsert(stored, batch, table.keys), materialized=True)
        self._note(noted | {"step": DONE})
        return tuple(noted[c] for c in LINE)

    def _plan(self, table: NightlyTable, store: PartitionedTable, before: dict | None, until: str, at: datetime) -> dict:
        """Writes the changes of a run and notes them before the table is touched."""
        rows = table.rows(store, str(before["run_at"]) if before else None, until)
        path = f"{self.root}/changes/{table.name}/{uuid.uuid4().hex}"
        changed_rows(store.holding(rows) if before else None, rows, table.keys).write.parquet(path)
        added, size = self.spark.read.parquet(path).agg(F.count_if("_new"), F.count(F.lit(1))).first()
        total = added + (before["rows_total"] if before else 0)
        line = dict(zip(LINE, (at, table.name, added, size - added, total), strict=True)) | {"step": PLANNED, "path": path}
        self._note(line)
        return line

    def _note(self, line: dict) -> None:
        names = [c.split()[0] for c in RECORD.split(", ")]
        self.spark.createDataFrame([tuple(line[n] for n in names)], RECORD).coalesce(1).write.mode("append").parquet(self.record)


def changed_rows(stored: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key is new (``_new``) or whose stored row differs in any
    column, NULL equal to NULL."""
    if stored is None:
        return rows.withColumn("_new", F.lit(True))
    old = stored.select(*keys, F.struct(*rows.columns).alias("_old"))
    joined = rows.join(old, list(keys), "left")
    differs = ~F.col("_old").eqNullSafe(F.struct(*rows.columns))
    return joined.where(differs).select(*rows.columns, F.col("_old").isNull().alias("_new"))


def _millis(time: str) -> int:
    return int(datetime.fromisoformat(time).replace(tzinfo=UTC).timestamp() * 1000)


def shop_tables(spark: SparkSession, source_dir: str) -> list[NightlyTable]:
    """The shop's incremental orders, customer history, current orders of the
    change log, and lake of order landings."""

    def orders(store: PartitionedTable, since: str | None, until: str) -> DataFrame:
        landed = time_slice(read_raw(spark, source_dir, "shop_orders"), "landed_at", since, until)
        batch = incremental.full_reload(staging.stg_orders_landed(landed))
        return batch if since is None else incremental_rows(batch, store.newest_partition(), "order_date")

    def history(store: PartitionedTable, since: str | None, until: str) -> DataFrame:
        extracts = time_slice(read_raw(spark, source_dir, "customer_extracts"), "extracted_at", since, until)
        if since is None:
            return customer_history.history_from_extracts(extracts)
        return customer_history.changed_versions(store.read_only([customer_history.OPEN]), extracts)

    def current(store: PartitionedTable, since: str | None, until: str) -> DataFrame:
        log = read_raw(spark, source_dir, "order_change_log").where(F.col("ts_ms") < _millis(until))
        return cdc.cdc_current_state(log if since is None else log.where(F.col("ts_ms") >= _millis(since)))

    def landings(store: PartitionedTable, since: str | None, until: str) -> DataFrame:
        return time_slice(read_raw(spark, source_dir, "shop_orders"), "landed_at", since, until).dropDuplicates(landing)

    landing = ["order_id", "landed_at"]
    return [
        NightlyTable("fct_orders_incremental", incremental.KEY, incremental.order_month(), orders),
        NightlyTable("customers_snapshot", ["customer_id", "valid_from"], customer_history.closing_month(), history),
        NightlyTable("orders_cdc_current", ["order_id"], F.date_format("last_modified_at", "yyyy-MM"), current),
        NightlyTable("orders_lake", landing, F.substring("order_date", 1, 7), landings, keys_move=False),
    ]
