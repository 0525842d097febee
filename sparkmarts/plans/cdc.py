"""Current state of orders rebuilt from the append-only change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.scalars import from_epoch_millis, iso_timestamp
from sparkmarts.operators.history import periods_from_events
from sparkmarts.operators.latest import latest_per_key

# Order of events within an order: change time, then event id as the
# tie-breaker for two changes in the same millisecond.
EVENT_ORDER = ["ts_ms", "event_id"]
EVENT_COLUMNS = ["order_id", "customer_id", "status", "total_amount", "event_timestamp", "op", *EVENT_ORDER]
DELETE = "d"


def current_state_columns(latest: DataFrame) -> DataFrame:
    """Renames a latest-event row into the current-state shape."""
    return latest.select(
        "order_id",
        "customer_id",
        F.col("status").alias("current_status"),
        "total_amount",
        iso_timestamp("event_timestamp").alias("last_modified_at"),
        F.col("op").alias("last_operation"),
    )


def cdc_current_state(events: DataFrame, drop_deletes: bool = False) -> DataFrame:
    """One row per order from its latest event (greatest ts_ms, then greatest
    event_id).  Arrival order and redelivered events do not matter.  Deletes
    are kept as ``last_operation = 'd'`` unless ``drop_deletes``, which
    filters after the latest event is chosen."""
    latest = latest_per_key(events.select(*EVENT_COLUMNS), ["order_id"], EVENT_ORDER)
    state = current_state_columns(latest)
    if drop_deletes:
        state = state.where(~F.col("last_operation").eqNullSafe(F.lit(DELETE)))
    return state


def order_status_history(events: DataFrame) -> DataFrame:
    """Each order's statuses with the time from when to when they held.

    Of an order's events in one millisecond the one with the greatest event_id
    counts, so repeated deliveries and the order of arrival don't matter.  A
    deleted order has no status until a later event brings it back.
    """
    rows = events.select("order_id", "ts_ms", "event_id", "status", "op")
    rows = latest_per_key(rows, ["order_id", "ts_ms"], ["event_id"])
    rows = rows.withColumn("_at", from_epoch_millis("ts_ms"))
    return periods_from_events(rows, ["order_id"], ["status"], "_at", F.col("op") == DELETE)
