"""Merges find moved keys through an index and open only what they touch."""

import glob

from pyspark.sql import functions as F

from sparkmarts.operators.merge import upsert
from sparkmarts.sources.key_index import slot_of
from sparkmarts.sources.partitioned import PartitionedTable
from sparkmarts.workspace import Workspace

SCHEMA = "id long, month string, amount long"


def orders(spark, ids, amount=0, month=None):
    """Made-up orders, a hundred a month, with ids in steps of ten."""
    return spark.createDataFrame([(i * 10, month or f"2026-{i // 100 + 1:02}", amount) for i in ids], SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def spoil(folder, spared):
    """Make all data files unreadable but those whose path names a spared partition."""
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if not any(s in f for s in spared)]
    for path in files:
        with open(path, "wb") as f:
            f.write(b"unreadable")
    return len(files)


def test_a_merge_reads_only_the_slots_and_months_it_touches(spark, scratch):
    ws = Workspace(scratch)
    table = PartitionedTable(spark, f"{ws.database(spark)}.orders", ws.path("t"), F.col("month"), ["id"], slot_keys=150)
    table.replace(orders(spark, range(1100)))

    def merge(batch):
        return table.merge(batch, lambda stored, increment: upsert(stored, increment, ["id"]))

    merge(orders(spark, [1099], 1))  # builds the index
    assert len(table.index.table(F.lit(0)).partitions()) == 8
    # An order moves from May to November, next to a new one.
    assert spoil(f"{ws.path('t')}", ["_part=2026-05", "_part=2026-11", "_part=3", "_part=7", "-increment"]) > 10
    merge(orders(spark, [450], 2, "2026-11").union(orders(spark, [1100], 2, "2026-11")))
    assert rows_of(table.read_only(["2026-05"]).agg(F.count("*"), F.max("id"))) == [(99, 4990)]
    assert rows_of(table.read_only(["2026-11"]).where("amount = 2").select("id")) == [(4500,), (11000,)]
    # It moves on; the index knows its new place.
    merge(orders(spark, [450], 3, "2026-05"))
    assert rows_of(table.read_only(["2026-05", "2026-11"]).where("id = 4500")) == [(4500, "2026-05", 3)]


def test_new_keys_open_new_slots(spark, scratch):
    ws = Workspace(scratch)
    table = PartitionedTable(spark, f"{ws.database(spark)}.orders", ws.path("t"), F.col("month"), ["id"], slot_keys=50)
    table.replace(orders(spark, range(20)))
    for day in range(1, 6):
        ids = range(day * 20, day * 20 + 20)
        table.merge(orders(spark, ids), lambda stored, increment: upsert(stored, increment, ["id"]))
    assert rows_of(table.read()) == rows_of(orders(spark, range(120)))
    assert len(table.index.table(F.lit(0)).partitions()) == 2


def test_slots_are_the_ranges_between_bounds(spark):
    bounds = [3, 7, 8, 20]
    found = spark.range(25).select("id", slot_of(F.col("id"), bounds).alias("slot")).collect()
    assert all(r.slot == sum(b <= r.id for b in bounds) for r in found)
    assert spark.range(1).select(slot_of(F.col("id"), [])).first()[0] == 0
