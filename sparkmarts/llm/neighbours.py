"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors are divided into lists around centroids of even weight.  A vector near
the border of several lists is stored in each of them, found through a neighbour
graph of the centroids held in memory.  A query opens every list whose centroid
is not much farther than the nearest one, and compares exactly within them.  It
opens the nearest lists first, and then four times as many in each turn; these
return only vectors that beat the worst of the best found so far.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.llm.tables import saved

PIECE = 4096
FIRST_LISTS = 4


@dataclass
class ListIndex:
    """Centroids, and for each of them its nearest others."""

    centroids: np.ndarray
    graph: np.ndarray
    largest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add a component that gives all stored vectors one length.

        The nearest vector is then the one with the largest inner product.
        """
        rest = np.maximum(self.largest**2 - np.square(vectors).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def near(self, points: np.ndarray, steps: int, ratio: float, most: int) -> list[np.ndarray]:
        """Lists of each point, nearest first: within ``ratio`` times the least distance.

        Walks the graph from a few entries, always on from the nearest centroid
        not yet visited, for ``steps`` steps.
        """
        n, rows = len(self.centroids), np.arange(len(points))[:, None]
        known, open_ = np.full((len(points), n), np.inf), np.full((len(points), n), np.inf)
        following = np.broadcast_to(np.arange(0, n, max(1, n // 8)), (len(points), len(range(0, n, max(1, n // 8)))))
        for _ in range(min(steps, n) + 1):
            away = np.square(points[:, None, :] - self.centroids[following]).sum(2)
            open_[rows, following] = np.where(np.isinf(known[rows, following]), away, open_[rows, following])
            known[rows, following] = away
            at = open_.argmin(1)
            open_[rows[:, 0], at] = np.inf
            following = self.graph[at]
        order = np.argsort(known, axis=1, kind="stable")[:, :most]
        away = np.take_along_axis(known, order, 1)
        within = away <= ratio**2 * away[:, :1] + 1e-12
        return [o[w] for o, w in zip(order, within, strict=True)]

    def within(self, points: np.ndarray, ratio: float) -> list[np.ndarray]:
        """Lists of each point, nearest first: the nearest few, and every one whose
        centroid is within ``ratio`` times the distance of the second nearest.

        The nearest one may be the point itself, far from all others.
        """
        away = np.square(points).sum(1)[:, None] + np.square(self.centroids).sum(1) - 2 * points @ self.centroids.T
        order = np.argsort(away, axis=1, kind="stable")
        away = np.maximum(np.take_along_axis(away, order, 1), 0)
        open_ = away <= ratio**2 * away[:, 1:2] + 1e-9 * self.largest**2 if away.shape[1] > 1 else away >= 0
        open_[:, :FIRST_LISTS] = True
        return [lists[x] for lists, x in zip(order, open_, strict=True)]


def fit_lists(sample: np.ndarray, lists: int, largest: float) -> ListIndex:
    """Divide a sample evenly by halving it at medians, then settle the centroids."""
    index = ListIndex(np.zeros((0, 0)), np.zeros((0, 0), int), largest)
    points, groups = index.lift(sample), [np.arange(len(sample))]
    chance = np.random.default_rng(5)
    while len(groups) < lists:
        groups.sort(key=len)
        group = groups.pop()
        if len(group) < 2:
            groups.append(group)
            break
        a, b = points[chance.choice(group, 2, replace=False)]
        for _ in range(4):
            side = points[group] @ (a - b)
            half = side > np.median(side)
            if half.any() and not half.all():
                a, b = points[group[half]].mean(0), points[group[~half]].mean(0)
        order = np.argsort(points[group] @ (a - b), kind="stable")
        groups += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]
    centroids = np.array([points[g].mean(0) for g in groups])
    for _ in range(6):
        away = np.square(centroids).sum(1) - 2 * points @ centroids.T
        own = away.argmin(1)
        # Crowded lists look farther away, which keeps their sizes even.
        crowd = np.bincount(own, minlength=len(centroids)) / (len(points) / len(centroids))
        own = (away + 0.05 * np.abs(away).mean() * np.maximum(crowd - 1, 0)).argmin(1)
        for i in np.unique(own):
            centroids[i] = points[own == i].mean(0)
    away = np.square(centroids).sum(1) - 2 * centroids @ centroids.T
    return ListIndex(centroids, np.argsort(away, axis=1)[:, : min(24, len(centroids))], largest)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has a direction: no null or non-finite component, not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    list_size: int = 256,
    fit_rows: int = 20_000,
    copies: int = 4,
    copy_ratio: float = 1.05,
    open_ratio: float = 1.3,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller vec_id.  Vectors that are
    null, zero or hold null or non-finite components take no part; all others
    must have one length.  Rows that repeat a vec_id count once.

    Centroids are fitted on the driver to at most ``fit_rows`` vectors chosen by
    a hash of their id; every vector is stored, in up to ``copies`` lists.  A
    query opens all lists within ``open_ratio`` times the distance of its second
    nearest one, however many these are: vectors without clusters have their neighbours
    spread over a large share of the lists.
    """
    vectors, queries = (usable(x, "embedding").select("vec_id", "embedding") for x in (vectors, queries))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, largest = vectors.agg(F.count("*"), F.sqrt(F.max(length))).first()
    schema = "list int, turn int, vec_id long, embedding array<float>"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).toArrow()["embedding"].to_pylist()
    lists = max(1, min(n // list_size, len(sample) // 8))
    index = fit_lists(np.array(sample or [[0.0]], np.float64), lists, largest or 0.0)

    def placed(lists_of: Callable[[np.ndarray], list[np.ndarray]]):
        def run(batches):
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    points = index.lift(np.array(part["embedding"].to_pylist(), np.float64))
                    own = lists_of(points)
                    rows = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]))
                    turns = turn_of(np.concatenate([np.arange(len(x)) for x in own]))
                    yield pa.record_batch(
                        [pa.array(np.concatenate(own), pa.int32()), turns, part["vec_id"].take(rows), part["embedding"].take(rows)],
                        ["list", "turn", "vec_id", "embedding"],
                    )

        return run

    stored = saved(vectors.mapInArrow(placed(lambda x: index.near(x, 32, copy_ratio, copies)), schema), "postings")
    asked = saved(queries.mapInArrow(placed(lambda x: index.within(x, open_ratio)), schema), "postings")
    pieces = stored.groupBy("list").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    for turn in range(int(turn_of(np.array([lists - 1]))[0].as_py()) + 1):
        asking = asked.where(F.col("turn") == turn)
        if found is None:
            asking = asking.withColumn("least", F.lit(None).cast("double"))
        else:
            full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
            asking = asking.join(full, "vec_id", "left")
        new = _meet(stored, asking, pieces).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
        new = new if found is None else new.union(found.drop("rank"))
        found = saved(new.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "nearest")
    return found.select("query_id", "rank", "vec_id", "score")


def turn_of(places: np.ndarray) -> pa.Array:
    """The turn in which a query opens its lists, by their place from the nearest on."""
    turns = np.ceil(np.log(np.maximum((places + 1) / FIRST_LISTS, 1)) / np.log(4) - 1e-9)
    return pa.array(turns, pa.int32())


def _meet(stored: DataFrame, asking: DataFrame, pieces: DataFrame):
    """Bring queries to the vectors of their lists.

    Long lists are cut into pieces on both sides; every piece meets every piece
    of the other side.
    """
    sizes = pieces.join(asking.groupBy("list").agg(F.ceil(F.count("*") / PIECE).alias("asking")), "list")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(sizes.toDF("list", "pieces", "asking")), "list")  # a row for each of at most fit_rows / 8 lists
        rows = rows.withColumn(f"{own}_at", F.pmod(F.xxhash64("vec_id"), F.col(own)))
        return rows.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    keys = ["list", "pieces_at", "asking_at"]
    left, right = dealt(stored, "pieces", "asking"), dealt(asking, "asking", "pieces")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _compare(k: int):
    """The k best stored vectors of one piece for each query, if as good as its ``least``."""

    def compare(stored: pa.Table, asked: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if stored.num_rows and asked.num_rows:
            ids, vectors = stored["vec_id"].to_numpy(), np.array(stored["embedding"].to_pylist(), np.float64)
            for query, vector, bound in zip(*(asked[c].to_pylist() for c in ("vec_id", "embedding", "least")), strict=True):
                rough = vectors @ np.array(vector)
                rough[ids == query] = -np.inf
                least = -np.inf if bound is None else bound
                if len(rough) > k:
                    least = max(least, np.partition(rough, -k)[-k])
                at = np.flatnonzero((rough >= least - 1e-9) & (rough > -np.inf))
                scores = (vectors[at] * np.array(vector)).sum(1)  # alike for equal vectors, as ties must be
                order = np.lexsort((ids[at], -scores))[:k]
                for column, values in zip(out, (np.full(len(order), query), ids[at][order], scores[order]), strict=True):
                    column.append(values)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out), strict=True)))

    return compare
