"""Whitened vectors against numpy."""

import numpy as np

from sparkmarts.llm import jobs
from sparkmarts.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, weight string"


def table(spark, vectors):
    """Vectors with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], SCHEMA)


def close_up_to_sign(a, b):
    return min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-9


def expected(vectors, by_count):
    x = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = x if by_count else np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return len(fit), ((len(fit) * x - fit.sum(0)) ** 2).sum(1), (x - fit.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])


def test_equals_numpy_with_and_without_counts(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.normal(size=(60, 5)) * [5, 4, 3, 2, 1]).tolist()
    vectors += [vectors[7]] * 40
    for by_count in (False, True):
        found = whiten(table(spark, vectors), components=3, by_count=by_count)
        rows = sorted(found.rows.collect(), key=lambda r: r.vec_id)
        n, deviation, white = expected(vectors, by_count)
        assert (found.n, [int(r.deviation) for r in rows]) == (n, deviation.tolist())
        got = np.array([r.whitened for r in rows])
        assert all(close_up_to_sign(got[:, i], white[:, i]) for i in range(3))
        assert found.identity_error < 1e-9
        assert len({tuple(r.whitened) for r in rows[60:]}) == 1


def test_odd_vectors(spark):
    bad = [None, [1.0, None], [float("nan"), 0.0], [float("inf"), 0.0]]
    found = whiten(table(spark, [*bad, [1.0, 0.0], [1.0], [3.0, 0.0], []]), components=4)
    rows = {r.vec_id: r for r in found.rows.collect()}
    assert sorted(rows) == [4, 5, 6, 7]
    assert rows[4].whitened == rows[5].whitened and rows[4].whitened[1] is None  # the second entry never varies
    assert found.n == 3 and found.explained == [1.0, 0.0]
    assert whiten(table(spark, bad)).rows.count() == 0
    huge = whiten(table(spark, [[2.0**40], [-(2.0**40)], [0.0]])).rows.collect()  # squares beyond 64 bits
    assert sorted(int(r.deviation) for r in huge) == [0, (3 * 2**48) ** 2, (3 * 2**48) ** 2]


def test_job_returns_four_components_of_each_vector(spark, odd_dir):
    rows = jobs.whitened_vectors(spark, odd_dir).collect()
    source = [r.embedding for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    usable = [v for v in source if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    n, deviation, _ = expected(usable, False)
    assert sorted(r.deviation for r in rows) == sorted(np.repeat(deviation, 4).tolist())
    assert {r.n for r in rows} == {n} and {r.component for r in rows} == {1, 2, 3, 4}
