"""Data-quality assertions.  Each returns the violating rows (or keys); an
empty result passes.  NULL keys are left to the not-null check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur in two or more rows, with ``occurrences``.

    A hash aggregate with partial combine: a hot key is pre-counted in every
    task, so no task receives all of its rows."""
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (empty strings are not NULL)."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One pass over ``df``: (column_name, null_rows) for each column."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_rows")


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose value is not NULL and not exactly one of ``values``."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with that
    ``field`` value (a left anti join; repeated child rows are all kept)."""
    parent_keys = parent.select(F.col(field).alias("_parent_key"))
    cond = child[column] == parent_keys["_parent_key"]
    return child.where(F.col(column).isNotNull()).join(parent_keys, cond, "left_anti")


def violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true; NULL passes (three-valued)."""
    return df.where(condition)
