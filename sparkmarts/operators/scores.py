"""Scores from 1 up by how many rows have a lower value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A column's values are ranked in this many ranges side by side.
RANGES = 100


def quantile_scores(rows: DataFrame, scores: Mapping[str, str], groups: int) -> DataFrame:
    """Adds a score of 1 to ``groups`` for each named column (column: name of its
    score): 1 + floor(groups * lower / rows), where ``lower`` is the number of rows
    whose value is strictly less.  Equal values score alike.

    ``rows`` is read several times and must not change in between, so it should
    be a stored table.  Its size and approximate range bounds come back to the
    driver: one number and at most ``RANGES`` values a column.
    """
    steps = [i / RANGES for i in range(1, RANGES)]
    size, *bounds = rows.select(F.count(F.lit(1)), *[F.percentile_approx(c, steps) for c in scores]).first()
    return rows.withColumns(
        {
            score: _score(c, _score_starts(rows, c, size, within or [], groups), groups)
            for (c, score), within in zip(scores.items(), bounds, strict=True)
        }
    )


def _score(column: str, starts: Column, groups: int) -> Column:
    reached = [F.when(F.col(column) >= starts[i], 1).otherwise(0) for i in range(groups - 1)]
    return sum(reached, F.lit(1))


def _score_starts(rows: DataFrame, column: str, size: int, bounds: list, groups: int) -> Column:
    """The least value of each score above 1 (NULL where no value reaches it).

    Rows of one value count together, however many they are.  The distinct values
    are sorted within ranges; how many rows lie below a range is added from the
    ranges' totals.  Any bounds give the same result, even ones only ease the work.
    """
    kind = rows.schema[column].dataType
    cuts = F.array(*[F.lit(str(b)).cast(kind) for b in sorted(set(bounds))]).cast(T.ArrayType(kind))
    values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_range", F.size(F.filter(cuts, lambda cut: cut <= F.col("_value"))))

    def below(count: str, window) -> Column:
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = values.groupBy("_range").agg(F.sum("_rows").alias("_rows"))
    ranges = ranges.select("_range", below("_rows", Window.orderBy("_range")).alias("_below_range"))
    inside = values.withColumn("_below", below("_rows", Window.partitionBy("_range").orderBy("_value")))
    lower = (F.col("_below") + F.col("_below_range")) * groups
    ranked = inside.join(ranges, "_range")
    return ranked.select(F.array(*[F.min(F.when(lower >= k * size, F.col("_value"))) for k in range(1, groups)])).scalar()
