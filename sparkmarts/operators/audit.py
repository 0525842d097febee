"""A stored table compared with what it should hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_stored(full: DataFrame, stored: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Rows of both tables by key: ``_full`` and ``_stored`` hold the other
    columns, NULL where the key is absent, and ``_rows`` counts the stored rows.

    ``full`` has one row a key and the columns to compare.  Blocks whose checksums
    agree hold the same rows (``block``: an expression such as the month of a
    date).  Only keys found in other blocks, on either side, are compared row by
    row; all others are left out.  Both tables are read several times, so ``full``
    should be stored too.
    """
    keys = list(keys)
    stored = stored.select(*full.columns)
    blocks = _differing_blocks(full, stored, block)
    suspects = full.unionByName(stored).join(blocks, block.eqNullSafe(F.col("_block")), "left_semi").select(*keys).distinct()
    values = F.struct(*[c for c in full.columns if c not in keys])
    f = full.join(suspects, keys, "left_semi").select(*keys, values.alias("_full"))
    s = stored.join(suspects, keys, "left_semi").groupBy(*keys).agg(F.min(values).alias("_stored"), F.count(F.lit(1)).alias("_rows"))
    return f.join(s, keys, "full_outer")


def _differing_blocks(full: DataFrame, stored: DataFrame, block: Column) -> DataFrame:
    """Blocks whose rows differ, by row count and sum of row hashes."""
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    row_hash = F.xxhash64(*full.columns, *[F.isnull(c) for c in full.columns]).cast("decimal(38,0)")

    def sums(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(block.alias(f"_{side}")).agg(F.struct(F.count(F.lit(1)), F.sum(row_hash)).alias(f"_{side}_sums"))

    joined = sums(full, "full").join(sums(stored, "stored"), F.col("_full").eqNullSafe(F.col("_stored")), "full_outer")
    differ = joined.where(~F.col("_full_sums").eqNullSafe(F.col("_stored_sums")))
    return differ.select(F.coalesce("_full", "_stored").alias("_block"))
