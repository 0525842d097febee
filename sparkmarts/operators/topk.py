"""Top-k with a stable rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    The limit is planned as a top-k (each task keeps only its best ``n``
    rows), so at most ``n`` rows per task reach the final merge; numbering
    happens after the limit, on at most ``n`` rows.  ``order`` must end with
    a tie-breaker for the result to be deterministic.
    """
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *df.columns)
