"""Operators checked against small brute-force Python models on generated
rows (keys repeat, values include NULL, times tie)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmarts.operators.history import scd2_from_snapshots, scd2_snapshot
from sparkmarts.operators.latest import latest_per_key
from sparkmarts.operators.merge import upsert
from sparkmarts.plans import incremental

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 1, 1)

keys = st.integers(min_value=1, max_value=6)
small_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", ""]))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 5), st.integers(0, 99)), min_size=1, max_size=25))
def test_latest_per_key_matches_python(spark, rows):
    # Ties on (k, t) carry identical rows, as the operator requires.
    rows = [(k, t, (k * 7 + t) % 11) for k, t, _ in rows]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    expected = {}
    for k, t, v in rows:
        if k not in expected or t > expected[k][1]:
            expected[k] = (k, t, v)
    assert rows_of(latest_per_key(df, ["k"], ["t"])) == sorted(expected.values(), key=repr)


@SETTINGS
@given(
    st.dictionaries(keys, st.integers(0, 9), max_size=6),
    st.dictionaries(keys, st.integers(10, 19), max_size=6),
)
def test_upsert_matches_dict_update(spark, target, batch):
    schema = "k bigint, v bigint"
    merged = upsert(
        spark.createDataFrame(list(target.items()), schema), spark.createDataFrame(list(batch.items()), schema), ["k"]
    )
    expected = dict(target)
    expected.update(batch)
    assert rows_of(merged) == sorted(expected.items(), key=repr)


def python_history(snapshots):
    """Type 2 history by applying snapshots one by one (the stated rules)."""
    history = []
    for at, rows in snapshots:
        open_by_key = {h["k"]: h for h in history if h["valid_to"] is None}
        for k, c, extra in rows:
            current = open_by_key.get(k)
            if current is None:
                history.append({"k": k, "c": c, "x": extra, "valid_from": at, "valid_to": None})
            elif current["c"] != c:
                current["valid_to"] = at
                history.append({"k": k, "c": c, "x": extra, "valid_from": at, "valid_to": None})
    return sorted(((h["k"], h["c"], h["x"], h["valid_from"], h["valid_to"]) for h in history), key=repr)


snapshot_rows = st.dictionaries(keys, st.tuples(small_text, st.integers(0, 3)), max_size=5)


@SETTINGS
@given(st.lists(snapshot_rows, min_size=1, max_size=4))
def test_snapshot_runs_and_one_pass_match_python(spark, extracts):
    snapshots = [
        (BASE + dt.timedelta(days=30 * i), [(k, c, x) for k, (c, x) in sorted(rows.items())])
        for i, rows in enumerate(extracts)
    ]
    schema = "k bigint, c string, x bigint"
    history = None
    for at, rows in snapshots:
        current = spark.createDataFrame(rows, schema)
        history = scd2_snapshot(history, current, ["k"], ["c"], F.lit(at))
        history = spark.createDataFrame(history.collect(), history.schema)
    expected = python_history(snapshots)
    assert rows_of(history) == expected
    flat = [(k, c, x, at) for at, rows in snapshots for k, c, x in rows]
    stacked = spark.createDataFrame(flat, schema + ", at timestamp_ntz")
    assert rows_of(scd2_from_snapshots(stacked, ["k"], ["c"], "at")) == expected


landing_rows = st.lists(
    st.tuples(keys, st.integers(0, 60), st.integers(0, 60), st.sampled_from(["p", "c", "r"])), max_size=20
)


def python_replay(rows, cutoffs):
    """The monthly incremental load run literally: each run reduces every
    visible row to the latest landing per order, keeps rows after the
    table's mark and upserts them."""
    table = {}
    for n, cut in enumerate(cutoffs):
        latest = {}
        for order_id, day, landed, status in rows:
            if landed < cut and (order_id not in latest or landed > latest[order_id][2]):
                latest[order_id] = (order_id, day, landed, status)
        mark = max((r[1] for r in table.values()), default=None)
        for order_id, (o, day, landed, status) in latest.items():
            if n == 0 or mark is None or day > mark:
                table[order_id] = (o, day, landed, status)
    return sorted(((o, BASE + dt.timedelta(days=d), s) for o, d, _, s in table.values()), key=repr)


@SETTINGS
@given(landing_rows)
def test_replay_in_one_pass_matches_python(spark, rows):
    # Landings of one order at the same time are copies.
    seen = {}
    for o, d, landed, s in rows:
        seen.setdefault((o, landed), (o, d, landed, s))
    rows = list(seen.values())
    cutoff_days = [10, 20, 35, 50]
    cutoffs = [str(BASE + dt.timedelta(days=c)) for c in cutoff_days]
    df = spark.createDataFrame(
        [(o, 1, BASE + dt.timedelta(days=d), s, None, BASE + dt.timedelta(days=landed)) for o, d, landed, s in rows],
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
        "total_amount decimal(10,2), landed_at timestamp_ntz",
    )
    got = incremental.replay_in_one_pass(df, cutoffs).select("order_id", "order_date", "status")
    assert rows_of(got) == python_replay(rows, cutoff_days)


merge_rows = st.dictionaries(keys, st.tuples(st.integers(1, 4), st.sampled_from(["x", "y"])), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(merge_rows, st.lists(merge_rows, min_size=1, max_size=3))
def test_partitioned_merges_match_dict_updates(spark, initial, batches):
    import tempfile

    from sparkmarts.sources.partitioned import PartitionedTable
    from sparkmarts.workspace import Workspace

    ws = Workspace(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    schema = "k bigint, month bigint, v string"
    store = PartitionedTable(spark, f"{ws.database(spark)}.t", ws.path("t"), F.col("month"), ["k"])
    store.replace(spark.createDataFrame([(k, m, v) for k, (m, v) in initial.items()], schema))
    expected = dict(initial)
    for batch in batches:
        # Keys may move to another month partition.
        rows = spark.createDataFrame([(k, m, v) for k, (m, v) in batch.items()], schema)
        store.merge(rows, lambda stored, inc: upsert(stored, inc, ["k"]))
        expected.update(batch)
    assert rows_of(store.read()) == sorted(((k, m, v) for k, (m, v) in expected.items()), key=repr)
    assert sorted(p for p in store.partitions()) == sorted({str(m) for m, _ in expected.values()})
