"""The incremental orders table: a keyed copy of the landing table, loaded by
a high-water mark on order_date and merged by order_id.

The table is stored partitioned by order month.  A run reads the mark from
the newest month alone, writes the picked rows once, and rewrites only the
months they land in or move out of; every other month keeps its files.  New
versions go to fresh folders before readers switch, so a failed run leaves
the table as it was and a rerun starts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import ts_literal
from sparkmarts.operators.audit import compare_stored
from sparkmarts.operators.latest import latest_per_key
from sparkmarts.operators.merge import EPOCH, incremental_rows, sync_columns, upsert
from sparkmarts.plans.staging import STG_ORDERS_COLUMNS
from sparkmarts.sources.partitioned import PartitionedTable

KEY = ["order_id"]


def order_month() -> Column:
    return F.date_format("order_date", "yyyy-MM")


def latest_landing(staged_landed: DataFrame) -> DataFrame:
    """One row per order_id: the one that landed last (rows equal in
    order_id and landed_at are copies)."""
    return latest_per_key(staged_landed, KEY, ["landed_at"])


def landed_before(staged_landed: DataFrame, cutoff: str) -> DataFrame:
    """Rows visible to a run at ``cutoff``; a typed filter, pushed into the
    Parquet scan."""
    return staged_landed.where(F.col("landed_at") < ts_literal(cutoff))


def next_version(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after one run: with no table every batch row is loaded;
    otherwise rows strictly after the table's latest order_date are upserted
    by order_id, and the stored rows follow the batch schema first."""
    batch = batch.select(*STG_ORDERS_COLUMNS)
    if target is None:
        return batch
    picked = incremental_rows(batch, target, "order_date")
    return upsert(sync_columns(target, picked.schema), picked, KEY)


def orders_table(spark: SparkSession, table: str, location_root: str) -> PartitionedTable:
    """The keyed orders table ``table``, partitioned by order month."""
    return PartitionedTable(spark, table, location_root, order_month(), KEY)


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def run_incremental(
    spark: SparkSession, table: str, staged_landed: DataFrame, location_root: str
) -> DataFrame:
    """One incremental run into catalog table ``table``: reduce the visible
    rows to the latest landing per order, pick the rows after the mark and
    merge them by order_id, rewriting only the months they touch.  With no
    table yet every row is loaded; when the batch schema differs from the
    stored one, the stored rows are brought to it and the table is rewritten
    once."""
    store = orders_table(spark, table, location_root)
    batch = latest_landing(staged_landed).select(*STG_ORDERS_COLUMNS)
    if not store.exists():
        return store.replace(batch)
    stored = store.read()
    if not _same_columns(stored, batch):
        return store.replace(next_version(stored, batch))
    picked = incremental_rows(batch, store.newest_partition(), "order_date")
    return store.merge(picked, lambda rows, increment: upsert(rows, increment, KEY))


def landed_between(staged_landed: DataFrame, start: str | None, end: str) -> DataFrame:
    """Rows landed in ``[start, end)`` (all before ``end`` when ``start`` is
    None); both bounds are pushed into the Parquet scan."""
    rows = landed_before(staged_landed, end)
    if start is not None:
        rows = rows.where(F.col("landed_at") >= ts_literal(start))
    return rows


def replay_runs(spark: SparkSession, table: str, staged_landed: DataFrame, cutoffs: list[str], location_root: str) -> DataFrame:
    """Runs the incremental load once per cutoff, persisting the table after
    each run, and returns the final table.

    Run k sees every row landed before its cutoff, but it reads only the rows
    that landed since the previous cutoff.  That is exact: an order without a
    new landing keeps the row the previous run saw, whose order_date is at
    most the table's high-water mark (it was either loaded, raising the mark
    to at least its date, or skipped for being at or below an earlier mark),
    so the strict comparison can never pick it; and for an order that did
    land again, its newest landing lies in the new slice.  Each run therefore
    costs the size of one slice, not of the whole history.
    """
    result = None
    previous = None
    for cutoff in cutoffs:
        rows = landed_between(staged_landed, previous, cutoff)
        result = run_incremental(spark, table, rows, location_root)
        previous = cutoff
    return result


def replay_in_one_pass(staged_landed: DataFrame, cutoffs: list[str]) -> DataFrame:
    """The table ``replay_runs`` ends with, computed in one plan.

    Each row belongs to the run whose slice it landed in (run 1 takes
    everything before the first cutoff; rows at or after the last cutoff are
    never seen).  Per order and run only the slice's latest landing matters
    (see ``replay_runs``).  The table's mark after run k is the running
    maximum of the slices' greatest order_date, because a run picks exactly
    the rows above the previous mark and upserts never lower the maximum.  A
    slice row is picked when its order_date exceeds the mark before its run,
    and the last run that picked an order decides its row.

    The per-run marks form a table with one row per cutoff, a size fixed by
    the parameters; everything else is keyed aggregation on order_id.
    """
    from pyspark.sql import Window

    bounds = [ts_literal(c) for c in cutoffs]
    run = F.lit(1)
    for b in bounds:
        run = run + F.when(F.col("landed_at") >= b, 1).otherwise(0)
    rows = staged_landed.withColumn("_run", run).where(F.col("_run") <= len(cutoffs))
    slice_latest = latest_per_key(rows, ["order_id", "_run"], ["landed_at"])
    per_run = slice_latest.groupBy("_run").agg(F.max("order_date").alias("_slice_max"))
    before = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_run.select("_run", F.max("_slice_max").over(before).alias("_mark_before"))
    floor = ts_literal(EPOCH)
    picked = slice_latest.join(F.broadcast(marks), "_run", "left").where(
        (F.col("_run") == 1) | (F.col("order_date") > F.coalesce(F.col("_mark_before"), floor))
    )
    last = latest_per_key(picked.select(*STG_ORDERS_COLUMNS, "_run"), KEY, ["_run"])
    return last.select(*STG_ORDERS_COLUMNS)


def monthly_cutoffs(first: str, last: str) -> list[str]:
    """First days of each month from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def full_reload(staged_landed: DataFrame) -> DataFrame:
    """What a full reload would hold: the latest landing of every order."""
    return latest_landing(staged_landed).select(*STG_ORDERS_COLUMNS)


def gap_audit(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Orders the incremental table lost (``missing``) or holds with other
    values than a full reload (``stale``; NULL equals NULL)."""
    f = full.alias("f")
    i = incremental.alias("i")
    joined = f.join(i, F.col("f.order_id") == F.col("i.order_id"), "full_outer")
    same = F.lit(True)
    for c in ["customer_id", "order_date", "status", "total_amount"]:
        same = same & F.col(f"f.{c}").eqNullSafe(F.col(f"i.{c}"))
    gap = (
        F.when(F.col("i.order_id").isNull(), F.lit("missing"))
        .when(F.col("f.order_id").isNull(), F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    return joined.select(
        F.coalesce(F.col("f.order_id"), F.col("i.order_id")).alias("order_id"),
        gap.alias("gap"),
        F.col("f.status").alias("status_full"),
        F.col("i.status").alias("status_incremental"),
    ).where(F.col("gap").isNotNull())


def stored_audit(full: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders where a stored table differs from a full reload: ``repeated``
    (stored more than once), ``unknown`` (only stored), ``missing`` (only in the
    reload) or ``stale`` (other values, NULL equals NULL).  ``full`` should be
    stored too; see ``compare_stored``."""
    gap = (
        F.when(F.col("_rows") > 1, "repeated")
        .when(F.col("_full").isNull(), "unknown")
        .when(F.col("_stored").isNull(), "missing")
        .when(~F.col("_full").eqNullSafe(F.col("_stored")), "stale")
    )
    once = F.when(F.col("_rows") == 1, F.col("_stored.status"))
    rows = compare_stored(full.select(*STG_ORDERS_COLUMNS), stored, KEY, order_month()).select(
        *KEY, gap.alias("gap"), F.col("_full.status").alias("status_full"), once.alias("status_stored")
    )
    return rows.where(F.col("gap").isNotNull())
