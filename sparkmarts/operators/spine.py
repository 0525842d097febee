"""Calendar spine and gap filling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def time_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` up to but excluding ``end``
    (2026-01-01 to 2027-01-01 gives 365 rows), column ``date_day``.

    The day count follows from the two parameters alone; the rows come from a
    distributed ``range``, so a long spine is not built in one task.
    """
    first = dt.date.fromisoformat(str(start))
    last = dt.date.fromisoformat(str(end))
    days = max((last - first).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("date_day")
    )


def fill_time_gaps(
    daily: DataFrame,
    spine: DataFrame,
    day_col: str,
    additive: dict[str, object],
) -> DataFrame:
    """Every spine day, with ``daily``'s columns where it has a row.  Additive
    columns of empty days get the given zero; other columns (ratios) stay
    NULL.  ``daily`` rows outside the spine drop out."""
    d = daily.withColumnRenamed(day_col, "_day")
    joined = spine.join(d, spine["date_day"] == d["_day"], "left").drop("_day")
    fills = {c: F.coalesce(F.col(c), F.lit(z).cast(daily.schema[c].dataType)) for c, z in additive.items()}
    return joined.withColumns(fills).select("date_day", *[c for c in daily.columns if c != day_col])

