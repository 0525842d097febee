"""Keyed tables whose merges rewrite only the partitions they touch.

The table is a catalog table of Parquet partitions, each partition pointing
at its own folder.  A merge writes the new contents of the touched
partitions to a fresh folder and then points just those partitions at it
(adding new ones, dropping emptied ones); every other partition keeps its
files.  A daily increment of a table partitioned by month therefore rewrites
about one month, not the whole history.  Readers see each partition switch
at once; folders are never overwritten in place, so a failed merge leaves the
table as it was and can simply run again.

A merge that touches several partitions switches them one after another
(catalog operations only, after all data is written).  A reader that starts
in between may see a key that moved between partitions in both or in
neither; closing that short window needs a table format with multi-partition
commits.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.sources.catalog import ensure_database
from sparkmarts.sources.key_index import HOME, SLOT_KEYS, KeyIndex

PART = "_part"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _literal(value: str | None) -> str:
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class PartitionedTable:
    """Catalog table ``name`` partitioned by the text value of ``partition``
    (an expression over the table's columns, such as the month of a date).

    With ``keys_move``, a key's row may change its partition.  Merges then find
    the partitions that hold a key through an index (see ``key_index``), which
    is built when the first merge needs it.  Otherwise the partition of a new
    row tells where an older one stands."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location_root: str,
        partition: Column,
        keys: Sequence[str],
        keys_move: bool = True,
        slot_keys: int = SLOT_KEYS,
    ):
        self.spark = spark
        self.name = name
        self.root = location_root.rstrip("/")
        self.partition = partition.cast("string")
        self.keys = list(keys)
        self.index = None
        if keys_move:

            def index_table(slot: Column) -> PartitionedTable:
                return PartitionedTable(spark, f"{name}__keys", location_root, slot, keys, keys_move=False)

            self.index = KeyIndex(index_table, keys, slot_keys)

    def _write(self, rows: DataFrame, path: str, balance: bool) -> dict[str | None, str]:
        """Writes rows (with the partition column) below ``path``, one folder
        per partition, and returns each written partition's folder.

        With ``balance``, rows are rebalanced on the partition first: adaptive
        query execution spreads a large partition over several tasks and files
        and lets small ones share a task, so no task writes into every
        partition and none holds a whole hot month.  Without it (a merge
        touching a few partitions) the tasks of the plan write directly."""
        if balance:
            rows = rows.hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(path)
        folders: dict[str | None, str] = {}
        for f in self.spark.read.schema(rows.schema).parquet(path).inputFiles():
            head, sep, tail = f.partition(f"/{PART}=")
            if sep:
                raw = tail.split("/", 1)[0]
                folders[None if raw == DEFAULT_PARTITION else unquote(raw)] = f"{head}/{PART}={raw}"
        return folders

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """The table's rows without the partition column."""
        return self.spark.table(self.name).drop(PART)

    def read_partitioned(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_only(self, values: Sequence[str | None]) -> DataFrame:
        """Rows of the given partitions; no other is opened."""
        named = [v for v in values if v is not None]
        hit = F.col(PART).isin(named) if named else F.lit(False)
        if None in values:
            hit = hit | F.col(PART).isNull()
        return self.read_partitioned().where(hit).drop(PART)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Rows with the partition column that ``rewrite`` takes."""
        return rows.withColumn(PART, self.partition)

    def partitions(self) -> list[str | None]:
        """Partition values from the catalog (metadata only)."""
        values = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            raw = row[0].split("=", 1)[1]
            values.append(None if raw == DEFAULT_PARTITION else unquote(raw))
        return values

    def _new_folder(self) -> str:
        db, _, table = self.name.rpartition(".")
        return f"{self.root}/{db or 'default'}/{table}/v-{uuid.uuid4().hex}"

    def replace(self, df: DataFrame) -> DataFrame:
        """Replaces the whole table with ``df``."""
        db, _, _ = self.name.rpartition(".")
        if db:
            ensure_database(self.spark, db, self.root)
        path = self._new_folder()
        keyed = df.withColumn(PART, self.partition)
        self._write(keyed, path, balance=True)
        if self.index is not None and self.index.exists():
            self.spark.sql(f"DROP TABLE {self.name}__keys")  # the catalog entry; the next merge builds the index anew
        if self.exists():
            if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                raise RuntimeError(f"{self.name} is a managed table; refusing to replace it")
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({_ddl(keyed)}) USING parquet PARTITIONED BY ({PART}) LOCATION '{path}'"
        )
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self.read()

    def rewrite(self, contents: DataFrame, touched: Sequence[str | None]) -> DataFrame:
        """Makes ``contents`` (rows with the partition column) the complete
        new contents of the ``touched`` partitions."""
        folders = self._write(contents, self._new_folder(), balance=False)
        existing = set(self.partitions())
        for value in touched:
            spec = f"PARTITION ({PART}={_literal(value)})"
            if value in folders and value in existing:
                self.spark.sql(f"ALTER TABLE {self.name} {spec} SET LOCATION '{folders[value]}'")
            elif value in folders:
                self.spark.sql(f"ALTER TABLE {self.name} ADD {spec} LOCATION '{folders[value]}'")
            elif value in existing:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")
        self.spark.sql(f"REFRESH TABLE {self.name}")
        return self.read()

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        materialized: bool = False,
    ) -> DataFrame:
        """Merges ``batch`` into the table, rewriting only the partitions its
        rows fall in and those holding stored rows of its keys.  ``combine(stored, batch)`` returns the new rows
        of those partitions from their stored rows and the batch.

        The batch is written once to the new version folder (unless it is
        ``materialized``, i.e. already read from stored files), so the small
        increment is not recomputed for each use.  Finding the touched
        partitions returns at most one value per partition.
        """
        if materialized:
            increment = batch
        else:
            staged = self._new_folder() + "-increment"
            batch.write.parquet(staged)
            increment = self.spark.read.parquet(staged)
        touched = self._touched(increment)
        if not touched:
            return self.read()
        new_rows = self.placed(combine(self.read_only(touched), increment))
        if self.index is not None:
            self.index.add(increment.select(*self.keys, self.partition.alias(HOME)))
        return self.rewrite(new_rows, touched)

    def _touched(self, rows: DataFrame) -> list[str | None]:
        """Partitions that ``rows`` fall in or that hold stored rows of their keys."""
        homes = rows.select(self.partition.alias(PART))
        if self.index is not None:
            if not self.index.exists():
                self.index.build(self.read_partitioned().select(*self.keys, F.col(PART).alias(HOME)))
            homes = homes.union(self.index.homes(rows))
        return [r[0] for r in homes.distinct().collect()]

    def holding(self, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that may hold the keys of ``rows``."""
        return self.read_only(self._touched(rows))

    def newest_partition(self) -> DataFrame:
        """Rows of the greatest partition value (for time partitions, the
        newest period), read from that partition alone."""
        values = [v for v in self.partitions() if v is not None]
        if not values:
            return self.read().where(F.lit(False))
        return self.read_partitioned().where(F.col(PART) == max(values)).drop(PART)
