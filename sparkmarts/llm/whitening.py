"""Whitening of embeddings by the covariance of their distinct quantized vectors.

Entries are scaled and rounded down to integers.  Rows that then hold the same
vector form one group, which enters the fit with weight one or with its number
of rows.  Each distinct vector is whitened once and joined back to its rows, so
equal vectors get exactly equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.tables import saved


@dataclass
class Whitening:
    """Whitened rows and how well the fit describes them."""

    rows: DataFrame
    n: int  # total weight of the fit
    explained: list[float]  # share of the total variance, by component
    identity_error: float


def quantized(column: str, scale: int, length: int) -> Column:
    """Entries as integers, with zeros up to ``length``."""
    entries = F.transform(column, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    return F.concat(entries, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size(column)))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def offsets(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exact: in 64 bits where its squares add up to less, else in Python's integers."""
    largest = n * int(max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))) + max(map(abs, sums), default=0)
    if largest**2 * max(x.shape[1], 1) >= 2**63:
        x = x.astype(object)
    return n * x - np.array(sums, x.dtype)


def covariance(points: DataFrame, centred, size: int, n: int) -> np.ndarray:
    """Weighted covariance of ``centred(batch)``, one matrix product a batch.

    Every task adds up its own products; Spark adds those cell by cell, and
    ``size`` squared numbers reach the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            away = centred(batch)
            total += (away * batch["weight"].to_numpy()[:, None]).T @ away
        yield pa.record_batch({"cells": pa.array([total.ravel()], pa.list_(pa.float64()))})

    cells = points.mapInArrow(multiply, "cells array<double>").select(F.posexplode("cells").alias("cell", "value"))
    found = cells.groupBy("cell").agg(F.sum("value")).toPandas().sort_values("cell")
    return found.iloc[:, 1].to_numpy(np.float64).reshape(size, size) / n


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, by_count: bool = False) -> Whitening:
    """Project vectors on the main components of their distinct vectors, each with variance one.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Rows whose
    vector is null or holds a null or non-finite entry are dropped; rows that
    repeat a vec_id all stay.  Shorter vectors count as filled up with zeros.
    Entries are multiplied by ``scale`` and rounded down.  Every distinct vector
    counts once in the fit, or with ``by_count`` as often as rows hold it.

    ``rows`` has ``vec_id``, ``deviation`` (the squared distance from the mean
    times the squared total weight, an exact whole number) and ``whitened``, an
    array of at most ``components`` numbers, those with the largest variance
    first.  A component without variance is null.  An empty table gives none.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(usable).select("vec_id", "embedding")
    length = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    rows = rows.select("vec_id", quantized("embedding", scale, length).alias("x"))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    distinct = saved(rows.groupBy("x").agg(weight.alias("weight")), "distinct_vectors")

    entries = [F.sum(F.col("x")[i].cast("decimal(38,0)") * F.col("weight")) for i in range(length)]
    n, *sums = distinct.agg(F.sum("weight"), *entries).first()
    n, sums = n or 1, [int(s or 0) for s in sums]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return offsets(_matrix(batch["x"]), n, sums).astype(np.float64) / n

    values, axes = np.linalg.eigh(covariance(distinct, centred, length, n))
    kept = np.argsort(-values, kind="stable")[:components]
    values, axes, total = values[kept], axes[:, kept], max(values.sum(), 0.0)
    varied = values > max(values[0], 0) * length * np.finfo(float).eps
    axes = axes[:, varied] / np.sqrt(values[varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = offsets(_matrix(batch["x"]), n, sums)
            found = (away.astype(np.float64) / n) @ axes
            squares = [int(s) for s in (away * away).sum(1)]
            yield pa.record_batch(
                {
                    "x": batch["x"],
                    "weight": batch["weight"],
                    "deviation": pa.array([s if s < 10**38 else None for s in squares], pa.decimal128(38, 0)),
                    "whitened": pa.array(list(found), pa.list_(pa.float64())),
                }
            )

    schema = "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"
    projected = distinct.mapInArrow(project, schema)
    size = int(varied.sum())
    means = projected.agg(F.lit(0), *[F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(size)]).first()[1:]
    means = np.array([m or 0.0 for m in means])
    error = np.abs(covariance(projected, lambda b: _matrix(b["whitened"]) - means, size, n) - np.eye(size)) if size else np.zeros(1)

    blank = F.array_repeat(F.lit(None).cast("double"), len(kept) - size)
    projected = projected.select("x", "deviation", F.concat("whitened", blank).alias("whitened"))
    explained = [float(v / total) if total else 0.0 for v in np.maximum(values, 0)]
    return Whitening(rows.join(projected, "x").drop("x"), n, explained, float(error.max()))
