"""Keyed merges for incremental tables: upsert, schema sync, high-water mark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmarts.functions.scalars import ts_literal
from sparkmarts.operators.latest import latest_per_key

EPOCH = "1970-01-01 00:00:00"


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key; other batch rows are
    added.  ``batch`` must hold one row per key (see ``latest_per_key``).

    Applying the same batch twice gives the same table.  The anti join lets
    Catalyst and AQE choose the strategy at run time: a small batch is
    broadcast after its real size is measured, a big one is merged with a
    shuffle on the key.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_newer(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Upsert where, per key, the row with the greatest ``version`` wins
    whether it is already stored or arrives now.  Late older rows and replays
    of a batch therefore change nothing."""
    return latest_per_key(target.unionByName(batch), keys, version)


def sync_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the shape of ``schema``: columns it lacks are added as NULL,
    columns ``schema`` lacks are dropped, changed types are cast."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def high_water_mark(target: DataFrame | None, ts_col: str, floor: str = EPOCH) -> Column:
    """The target's greatest ``ts_col`` (``floor`` when the target is empty),
    as a scalar subquery that Spark evaluates once per query."""
    floor_lit = ts_literal(floor)
    if target is None:
        return floor_lit
    return target.select(F.coalesce(F.max(ts_col), floor_lit)).scalar()


def incremental_rows(
    source: DataFrame, target: DataFrame | None, ts_col: str, floor: str = EPOCH
) -> DataFrame:
    """Rows an incremental run picks: all of them when there is no target yet,
    otherwise those strictly after the target's high-water mark.  Rows equal
    to the mark, late rows and updates of older rows are not picked."""
    if target is None:
        return source
    return source.where(F.col(ts_col) > high_water_mark(target, ts_col, floor))
