"""Which partition of a table holds a key: an index for merges by key.

The index is a table of keys and the partitions they stand in, cut into slots by
ranges of the first key.  A merge looks its keys up in their slots alone and
learns which partitions to rewrite, without reading the table.  New keys of most
sources are the largest ones, so a day's keys fall into few slots.

The index may name a partition that a key has left, which costs a merge some
reading; it never misses one, since keys are added before the table's own
partitions switch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from math import ceil
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

if TYPE_CHECKING:
    from sparkmarts.sources.partitioned import PartitionedTable

HOME = "home"  # the partition of the indexed table that holds the key
SLOT_KEYS = 5_000_000
BOUNDS = "slot_bounds"


def slot_of(value: Column, bounds: Sequence[int]) -> Column:
    """Number of bounds that are not above ``value``, found by halving."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < F.lit(bounds[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


class KeyIndex:
    """``table`` makes the index table, given its partition expression."""

    def __init__(self, table: Callable[[Column], PartitionedTable], keys: Sequence[str], slot_keys: int = SLOT_KEYS):
        self.table = table
        self.keys = list(keys)
        self.slot_keys = slot_keys

    def _value(self, df: DataFrame) -> Column:
        """The first key, or its hash if it is no whole number."""
        key = self.keys[0]
        value = F.col(key).cast("long") if isinstance(df.schema[key].dataType, IntegralType) else F.xxhash64(key)
        return F.coalesce(value, F.lit(0))

    def exists(self) -> bool:
        return self.table(F.lit(0)).exists()

    def build(self, homes: DataFrame) -> None:
        """Replaces the index with ``homes``: each key with its partition."""
        n = ceil(homes.count() / self.slot_keys)
        cuts = []
        if n > 1:
            cuts = homes.agg(F.percentile_approx(self._value(homes), [i / n for i in range(1, n)], 100 * n)).first()[0]
        bounds = sorted(set(cuts))
        store = self.table(slot_of(self._value(homes), bounds))
        store.replace(homes)
        self._keep(store, bounds)

    def _keep(self, store: PartitionedTable, bounds: Sequence[int]) -> None:
        store.spark.sql(f"ALTER TABLE {store.name} SET TBLPROPERTIES ('{BOUNDS}' = '{json.dumps(bounds)}')")

    def _open(self, keys: DataFrame) -> tuple[PartitionedTable, list[int], DataFrame, list[str]]:
        """The index table, its bounds, and the slots that ``keys`` fall in: their rows and names."""
        anywhere = self.table(F.lit(0))
        properties = anywhere.spark.sql(f"SHOW TBLPROPERTIES {anywhere.name} ('{BOUNDS}')").first()
        bounds = json.loads(properties["value"])
        store = self.table(slot_of(self._value(keys), bounds))
        slots = ["0"]
        if bounds:
            slots = [r[0] for r in keys.select(store.partition).distinct().collect()]  # at most one row a slot
        return store, bounds, store.read_only(slots), slots

    def homes(self, keys: DataFrame) -> DataFrame:
        """The partitions that may hold ``keys``."""
        rows = self._open(keys)[2]
        return rows.join(keys.select(*self.keys), self.keys, "left_semi").select(HOME)

    def add(self, homes: DataFrame) -> None:
        """Adds entries.  A full last slot is closed, so that larger keys open a new one."""
        store, bounds, rows, slots = self._open(homes)
        store.rewrite(store.placed(rows.unionByName(homes).distinct()), slots)
        last = str(len(bounds))
        if last in slots:
            size, largest = store.read_only([last]).agg(F.count(F.lit(1)), F.max(self._value(homes))).first()
            if size > self.slot_keys:
                self._keep(store, [*bounds, largest + 1])
