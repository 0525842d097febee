"""Type 2 history: snapshot steps, point-in-time lookups and integrity checks.

A history holds one row per version of a key with a half-open validity
interval ``[valid_from, valid_to)``; the open version has NULL ``valid_to``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _same(a: Column, b: Column, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def scd2_step(
    open_versions: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    watched: Sequence[str],
    as_of: Column,
) -> DataFrame:
    """One snapshot run against the open versions only.

    ``current`` is the source as of ``as_of`` with one row per key.  Returns
    the versions this run closes (``valid_to`` set to ``as_of``) together with
    the complete set of open versions after the run (``valid_to`` NULL).  A
    key new to the history opens a version; a key whose open version differs
    in a watched column (NULL equals NULL, NULL versus a value is a change)
    has it closed and a new one opened; unchanged keys and keys absent from
    ``current`` keep their open version.  Rerunning the same ``current``
    changes nothing.

    One full outer join on the key; each joined row yields its closed and its
    open version through one ``explode``, so the join and the source are
    computed once.  Work per run is proportional to the open versions plus
    the source, not to the whole history: closed versions are never read.
    """
    keys = list(keys)
    attrs = [c for c in current.columns if c not in keys]
    o = open_versions.select(*keys, F.struct(*attrs, VALID_FROM).alias("_o"))
    c = current.select(*keys, F.struct(*attrs).alias("_c"))
    j = o.join(c, keys, "full_outer")
    o_row, c_row = F.col("_o"), F.col("_c")
    both = o_row.isNotNull() & c_row.isNotNull()
    changed = both & ~_same(o_row, c_row, watched)
    opens_new = c_row.isNotNull() & (o_row.isNull() | changed)
    stamp = as_of.cast("timestamp_ntz")
    no_end = F.lit(None).cast("timestamp_ntz")

    def version(row: Column, start: Column, end: Column) -> Column:
        return F.struct(*[row[a].alias(a) for a in attrs], start.alias(VALID_FROM), end.alias(VALID_TO))

    closed = F.when(changed, version(o_row, o_row[VALID_FROM], stamp))
    opened = F.when(opens_new, version(c_row, stamp, no_end)).otherwise(version(o_row, o_row[VALID_FROM], no_end))
    rows = j.select(*keys, F.explode(F.array(closed, opened)).alias("_v"))
    return rows.where(F.col("_v").isNotNull()).select(*keys, "_v.*")


def scd2_snapshot(
    history: DataFrame | None,
    current: DataFrame,
    keys: Sequence[str],
    watched: Sequence[str],
    as_of: Column,
) -> DataFrame:
    """The whole history after one snapshot run (closed versions kept as
    they are, see ``scd2_step``).  With no history yet every key opens a
    version."""
    if history is None:
        return current.select(
            *current.columns,
            as_of.cast("timestamp_ntz").alias(VALID_FROM),
            F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        )
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_versions = history.where(F.col(VALID_TO).isNull()).drop(VALID_TO)
    return closed.unionByName(scd2_step(open_versions, current, keys, watched, as_of))


def scd2_from_snapshots(
    snapshots: DataFrame, keys: Sequence[str], watched: Sequence[str], ts_col: str
) -> DataFrame:
    """The whole history from a series of snapshots (one row per key and
    ``ts_col``) in one pass, equal to applying them one by one with
    ``scd2_snapshot``: a version opens at a key's first row and wherever a
    watched column differs from the key's previous row (keys missing from a
    snapshot stay open, so only present rows are compared); it closes where
    the next version opens.

    One shuffle on the key and one sort per key; both windows share them.  A
    key has at most one row per snapshot, which bounds each sort.  The windows
    are also partitioned by a hash of the key: that changes no group, but a
    later join on the key then shuffles the history too, which is what lets
    adaptive execution split a hot key of the other side.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, F.pmod(F.hash(*keys), F.lit(2))).orderBy(ts_col)
    first = F.row_number().over(w) == 1
    changed = first
    for c in watched:
        changed = changed | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    versions = snapshots.withColumn("_opens", changed).where("_opens").drop("_opens")
    attrs = [c for c in snapshots.columns if c not in keys and c != ts_col]
    return versions.select(
        *keys,
        *attrs,
        F.col(ts_col).alias(VALID_FROM),
        F.lead(ts_col).over(w).alias(VALID_TO),
    )


def periods_from_events(
    events: DataFrame, keys: Sequence[str], watched: Sequence[str], ts_col: str, ends: Column
) -> DataFrame:
    """Validity periods of a key's states from its change events, of which it
    has at most one at a time.

    An event opens a period when it is the key's first, follows an end, or
    differs from the event before it in a watched column (NULL equals NULL).
    Events for which ``ends`` holds open none: the key has no state until its
    next event.  A period lasts until the next one opens or an end comes.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(ts_col)
    after_end = F.coalesce(F.lag("_ends").over(w), F.lit(True))
    changed = after_end
    for c in watched:
        changed = changed | ~F.lag(c).over(w).eqNullSafe(F.col(c))
    marked = events.withColumn("_ends", F.coalesce(ends, F.lit(False))).withColumn("_marks", F.col("_ends") | changed)
    marked = marked.where("_marks").withColumn(VALID_TO, F.lead(ts_col).over(w))
    return marked.where("NOT _ends").select(*keys, *watched, F.col(ts_col).alias(VALID_FROM), VALID_TO)


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    attrs: dict[str, str],
) -> DataFrame:
    """Attaches to each fact the version valid at its ``ts_col``:
    ``valid_from <= ts`` and (``ts < valid_to`` or ``valid_to`` is NULL), so a
    fact exactly at a change time takes the new version.  ``attrs`` maps history
    columns to output names; they are NULL when no version matches.  Every
    fact row is kept once (versions of a key do not overlap).

    An equi-join on the key with a range condition; AQE splits a skewed key
    (for example a guest account with many orders) on the fact side, provided
    that ``history`` is stored or comes from ``scd2_from_snapshots``.
    """
    keys = list(keys)
    h = history.select(
        *[F.col(k).alias(f"_h_{k}") for k in keys],
        F.col(VALID_FROM).alias("_h_from"),
        F.col(VALID_TO).alias("_h_to"),
        *[F.col(src).alias(dst) for src, dst in attrs.items()],
    )
    cond = None
    for k in keys:
        eq = facts[k] == h[f"_h_{k}"]
        cond = eq if cond is None else cond & eq
    ts = facts[ts_col]
    cond = cond & (h["_h_from"] <= ts) & (h["_h_to"].isNull() | (ts < h["_h_to"]))
    joined = facts.join(h, cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], *[h[dst] for dst in attrs.values()])


def history_problems(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that break the history rules, with the first problem found:
    ``open_count`` when the key has not exactly one open version, ``overlap``
    when two intervals intersect or one is empty (``valid_to <= valid_from``).

    Sorted by start, intervals are disjoint exactly when each ends no later
    than the next one starts, so comparing neighbours is enough.  A key's
    versions number at most one per snapshot run, which bounds the window's
    per-key sort.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM), F.col(VALID_TO).asc_nulls_last())
    frm, to = F.col(VALID_FROM), F.col(VALID_TO)
    nxt = F.lead(VALID_FROM).over(w)
    flagged = history.select(
        *keys,
        to.isNull().alias("_open"),
        (
            (to.isNotNull() & (to <= frm))
            | (nxt.isNotNull() & (to.isNull() | (nxt < to)))
        ).alias("_bad"),
    )
    per_key = flagged.groupBy(*keys).agg(
        F.count_if("_open").alias("_opens"), F.max(F.col("_bad").cast("int")).alias("_overlap")
    )
    problem = F.when(F.col("_opens") != 1, F.lit("open_count")).when(
        F.col("_overlap") == 1, F.lit("overlap")
    )
    return per_key.select(*keys, problem.alias("problem")).where(F.col("problem").isNotNull())
