"""Shuffles whose tasks stay of one size however large the input is."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Tasks of about ``rows_per_task`` rows of ``df``, which is counted first; at
    least ``spark.sql.shuffle.partitions`` of them."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(df.count() / rows_per_task))
