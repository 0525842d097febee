"""Keyed change sets: what turns one state of a table into the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"
INSERT, UPDATE, DELETE, CONFLICT = "insert", "update", "delete", "conflict"


def _one_row_a_key(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """A struct of the key's values, and whether two of its rows differ."""
    values = F.struct(*[c for c in df.columns if c not in keys])
    low, high = F.min(values), F.max(values)
    return df.groupBy(*[F.col(k).alias(f"{name}_{k}") for k in keys]).agg(
        low.alias(name), (~low.eqNullSafe(high)).alias(f"{name}_differs")
    )


def keyed_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each key whose row differs between ``old`` and ``new``.

    Both have the same columns; identical rows of a state count once, and NULL
    equals NULL, in keys too.  ``change`` is ``insert`` for a new key, ``update``
    where any column differs, ``delete`` for a key that is gone, and
    ``conflict``, changed or not, where ``new`` holds different rows for one
    key.  Deletes and conflicts have only their key, all other rows the columns
    of ``new``.  Deleting the keys of updates and deletes from ``old`` and
    adding the rows of inserts and updates gives ``new``, conflicts aside.

    Each state is reduced to one row a key, with a partial result in every task,
    before both meet in a join on the key.
    """
    keys = list(keys)
    before, after = _one_row_a_key(old.select(*new.columns), keys, "_old"), _one_row_a_key(new, keys, "_new")
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & F.col(f"_old_{key}").eqNullSafe(F.col(f"_new_{key}"))
    joined = before.join(after, same_key, "full_outer")
    differs = F.col("_old_differs") | ~F.col("_old").eqNullSafe(F.col("_new"))
    change = (
        F.when(F.col("_new_differs"), CONFLICT)
        .when(F.col("_new").isNull(), DELETE)
        .when(F.col("_old").isNull(), INSERT)
        .when(differs, UPDATE)
    )
    own_key = [F.when(F.col("_new").isNull(), F.col(f"_old_{k}")).otherwise(F.col(f"_new_{k}")).alias(k) for k in keys]
    sent = F.when(change.isin(INSERT, UPDATE), F.col("_new")).alias("_sent")
    rows = joined.select(*own_key, sent, change.alias(CHANGE)).where(F.col(CHANGE).isNotNull())
    return rows.select(*[F.col(c) if c in keys else F.col(f"_sent.{c}") for c in new.columns], CHANGE)
