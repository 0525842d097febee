"""Column-level helpers shared by the models.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(38,2)"
COMPLETED = "completed"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c: str | Column) -> Column:
    """ISO 8601 text (``T`` separator, optional microseconds, no zone) as
    ``timestamp_ntz``.  With ANSI mode on, unparsable text fails the job."""
    return col(c).cast("timestamp_ntz")


def money(c: str | Column) -> Column:
    """Two-place decimal, as staged money columns are stored."""
    return col(c).cast(MONEY)


def total(c: str | Column) -> Column:
    """Wide decimal for sums, so results do not depend on Spark's own
    precision rules for each expression."""
    return col(c).cast(TOTAL)


def is_completed(status: str | Column = "status") -> Column:
    """Exact match on ``completed``: case and blanks matter, NULL is not."""
    return col(status) == F.lit(COMPLETED)


def completed_only(value: str | Column, status: str | Column = "status") -> Column:
    """``value`` where the status is completed, else NULL (skipped by sums)."""
    return F.when(is_completed(status), col(value))


def completed_or_zero(value: str | Column, status: str | Column = "status") -> Column:
    """``value`` where the status is completed, else 0; a completed NULL
    value stays NULL."""
    return F.when(is_completed(status), col(value)).otherwise(F.lit(0))


def timestamp_text(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus a fraction only when it is non-zero,
    trailing zeros dropped; NULL stays NULL."""
    return col(c).cast("string")


def text_label(c: str | Column) -> Column:
    """Text for a report; ``N/A`` when NULL or empty."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit("N/A"))


def date_label(c: str | Column) -> Column:
    """The first ten characters of a date or timestamp; ``-`` when NULL or empty."""
    return F.coalesce(F.nullif(F.substring(col(c).cast("string"), 1, 10), F.lit("")), F.lit("-"))


def ts_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal from ISO text or a naive datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double division taken once, NULL on a zero or NULL denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double when the denominator is positive,
    else 0.0."""
    return F.when(
        col(denominator) > 0, col(numerator).cast("double") / col(denominator).cast("double")
    ).otherwise(F.lit(0.0))


def bar_length(ratio: str | Column, width: int) -> Column:
    """Number of bar cells for a non-negative ratio: floor(ratio * width)."""
    return F.floor(col(ratio) * F.lit(float(width))).cast("bigint")


def epoch_millis(c: str | Column) -> Column:
    """Zone-less ISO text or ``timestamp_ntz`` as epoch milliseconds, reading
    the wall time as UTC (independent of the session time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, col(c).cast("timestamp_ntz"))


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds as the ``timestamp_ntz`` of their UTC wall time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", col(c), epoch)
