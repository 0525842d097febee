"""Parquet sources and sinks: raw files, flat datasets and the month lake."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmarts.functions.scalars import ts_literal
from sparkmarts.sources.schemas import LAKE_PARTITIONS, RAW_SCHEMAS, SHOP_ORDERS

DAY = "day"  # folder column of tables laid out by the day their rows arrived


def read_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scans a Parquet source with a declared schema; Catalyst prunes columns
    and pushes typed filters into the scan."""
    return spark.read.schema(schema).parquet(path)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the named raw sources of a landing folder, with its declared
    schema (see ``RAW_SCHEMAS``)."""
    return read_source(spark, source_path(source_dir, name), RAW_SCHEMAS[name])


def write_parquet(df: DataFrame, path: str) -> None:
    """Replaces a flat Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def write_lake(
    df: DataFrame,
    root: str,
    ts_col: str = "order_date",
    sort_col: str | None = None,
) -> None:
    """Writes rows under ``year=YYYY/month=MM`` of their ``ts_col``.

    Only months present in ``df`` are replaced (dynamic partition overwrite);
    other months of the lake stay as they are.  Year and month live only in
    folder names, never in the data files.

    The rows are rebalanced on (year, month) before writing: adaptive query
    execution splits a big month over several tasks and files instead of
    landing it in one task and merges small months into shared tasks, with no
    sampling pass.  Each file is sorted by time (tight min/max statistics for
    later filters).
    """
    ts = F.col(ts_col).cast("timestamp_ntz")
    keyed = df.withColumns(
        {"year": F.year(ts), "month": F.date_format(ts, "MM"), "_lake_ts": ts}
    )
    order = ["year", "month", "_lake_ts"] + ([sort_col] if sort_col else [])
    (
        keyed.hint("rebalance", "year", "month")
        .sortWithinPartitions(*order)
        .drop("_lake_ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(root)
    )


def read_lake(spark: SparkSession, root: str, schema: T.StructType = SHOP_ORDERS) -> DataFrame:
    """Reads a month lake from its root, so ``year`` and ``month`` folders
    become columns (``month`` as its zero-padded text)."""
    full = T.StructType(list(schema.fields) + list(LAKE_PARTITIONS.fields))
    return spark.read.schema(full).option("basePath", root).parquet(root)


def read_lake_month(
    spark: SparkSession, root: str, year: int, month: int, schema: T.StructType = SHOP_ORDERS
) -> DataFrame:
    """One month of the lake.  The filter is on the folder columns only, so
    Spark lists and opens nothing but that month's folder."""
    lake = read_lake(spark, root, schema)
    return lake.where((F.col("year") == year) & (F.col("month").cast("int") == month))


def write_sorted(df: DataFrame, path: str, sort_col: str) -> None:
    """Replaces a flat dataset with rows in ``sort_col`` order across and
    within files (a range shuffle, then a per-task sort), as a change log is
    stored in event-time order.  Each file then covers a narrow range of
    ``sort_col``, so later time filters skip most files by their statistics."""
    df.repartitionByRange(sort_col).sortWithinPartitions(sort_col).write.mode("overwrite").parquet(path)


def write_days(df: DataFrame, root: str, ts_col: str) -> None:
    """Adds a table's newly arrived rows under ``day=YYYY-MM-DD`` of ``ts_col``,
    the time they landed or were extracted.  A day written again is replaced;
    others stay.  ``time_slice`` opens only the days it needs."""
    days = df.withColumn(DAY, F.to_date(ts_col)).hint("rebalance", DAY)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(root)


def time_slice(df: DataFrame, ts_col: str, start: str | None, end: str | None) -> DataFrame:
    """Rows of a raw table with ``start <= ts_col < end`` (None: no bound).  The
    bounds reach the Parquet scan; where ``write_days`` laid the table out, no
    other day's folder is opened."""
    for bound, within in ((start, lambda c, t: c >= t), (end, lambda c, t: c < t)):
        if bound is not None:
            df = df.where(within(F.col(ts_col), ts_literal(bound)))
    if DAY in df.columns:
        first, last = (None if t is None else ts_literal(t).cast("date") for t in (start, end))
        df = df if first is None else df.where(F.col(DAY) >= first)
        df = df if last is None else df.where(F.col(DAY) <= last)
    return df.drop(DAY)


def text_slice(df: DataFrame, text_col: str, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ISO time text may lie in ``start <= time < end``: whole days,
    compared as text.  A filter on the parsed time can't reach the Parquet scan;
    put beside it, this one lets the scan skip files and row groups."""
    if start is not None:
        df = df.where(F.col(text_col) >= start[:10])
    if end is not None:
        df = df.where(F.col(text_col) < str(date.fromisoformat(end[:10]) + timedelta(days=1)))
    return df
