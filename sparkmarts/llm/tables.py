"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from sparkmarts.workspace import Workspace


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write rows below the session's shared checkpoint folder and read them back.

    Later steps start from the written files, so a lost executor repeats none
    of the work before them.
    """
    path = Workspace.for_run(df.sparkSession, name).path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by key for a later join on that key.

    The second grouping column repeats the key, but keeps the result from
    counting as partitioned by the key alone.  The join then shuffles both of
    its sides, which is what lets adaptive execution split a hot key.
    """
    return df.groupBy(key, F.pmod(F.hash(key), F.lit(2)).alias("_half")).agg(*aggregates).drop("_half")


def numbered(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, int]:
    """Add each row's place in its group (``at``, from 0) and the group's number of rows (``n``).

    Ranges of rows are sorted apart from each other; only their sizes, one row a
    range and group, are added up.  Also returns the largest ``n``.
    """
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The upper bits of this number are the range, the lower 33 the place in it.
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "ranges")
    rows = rows.withColumn("range", F.shiftright("row", 33)).withColumn("row", F.col("row").bitwiseAND(2**33 - 1))
    ranges = rows.groupBy(group, "range").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    every = Window.partitionBy(group)
    before = F.coalesce(F.sum("size").over(every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = saved(ranges.select(group, "range", (before - F.col("first")).alias("shift"), F.sum("size").over(every).alias("n")), "ranges")
    rows = rows.join(ranges, [group, "range"]).withColumn("at", F.col("row") + F.col("shift"))
    return rows.drop("range", "row", "shift"), ranges.agg(F.max("n")).first()[0] or 0


def map_rows(df: DataFrame, work: Callable[..., dict | None], schema: str) -> DataFrame:
    """Turn each row into one row of ``schema`` (None: no row) with a Python function."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [x for x in (work(*row) for row in row_values(batch)) if x is not None]
            yield pa.RecordBatch.from_pylist(out, arrow)

    return df.mapInArrow(run, schema)


def packed(df: DataFrame, column: str) -> DataFrame:
    """Compress a text column, so that shuffles of it move and store less; null stays null."""
    schema = StructType([StructField(column, BinaryType()) if f.name == column else f for f in df.schema])
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = row_values(batch.select([column]))
            small = pa.array([None if t is None else zstandard.compress(t.encode(), 3) for (t,) in texts], pa.binary())
            yield pa.record_batch([small if name == column else batch[name] for name in names], names)

    return df.mapInArrow(run, schema)


def unpacked(data: bytes | None) -> bytes:
    """The UTF-8 text of a packed value; none for null."""
    return b"" if data is None else zstandard.decompress(data)


def row_values(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch, converted a few hundred at a time."""
    for start in range(0, batch.num_rows, 256):
        part = batch.slice(start, 256)
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)
