"""Keep one row per key: the newest, or the only one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` tuple within each key.

    Written as ``max_by`` over a struct instead of ``row_number`` over a
    window: it is an aggregate with map-side partial combine (sort-based, as
    its buffer is a struct, so it spills instead of running out of memory), so
    a key with very many rows is reduced inside every task before the shuffle
    and only one row per key and task crosses it.  Rows that tie on ``order_by`` must be
    identical (callers break ties with an id column).  The same expression is
    valid in a streaming aggregation, where it keeps one state row per key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*rest), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(pick).select(*keys, "_latest.*").select(*df.columns)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapses exact copies to one row per key and fails the job when two
    rows of a key differ.

    The check runs inside the same aggregate (min and max of the row must
    agree), so it costs no extra pass over the data.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    row = F.struct(*rest)
    low, high = F.min(row), F.max(row)
    checked = F.when(
        low.eqNullSafe(high), low
    ).otherwise(F.raise_error(F.lit(f"conflicting rows for one key of {keys}")))
    return df.groupBy(*keys).agg(checked.alias("_row")).select(*keys, "_row.*").select(*df.columns)
