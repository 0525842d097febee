"""Text quality classifier: a linear model over n-grams scaled by Naive Bayes.

Features are indicators of hashed n-grams: one to three bytes of the text, and
one to three consecutive word shapes (length, first and last character, whether
the word repeats the one before), which see layout and repetition in any
language.  Each indicator is scaled by the log ratio of its frequency in good
and bad texts; a hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.rolling import gram_hashes, mix, split_words
from sparkmarts.llm.tables import map_rows, packed, row_values, unpacked

BITS = 17
MAP_BITS = 24
_SHAPE_OF_BYTE = np.zeros(256, np.uint64)
_SHAPE_OF_BYTE[48:58] = 1
_SHAPE_OF_BYTE[65:91] = 2
_SHAPE_OF_BYTE[97:123] = 3
_SHAPE_OF_BYTE[128:] = 3


@dataclass
class QualityModel:
    """Weight of each hashed n-gram, with its log count ratio multiplied in."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        length = np.sqrt(np.square(self.ratios[found]).sum()) or 1.0
        return float(1 / (1 + np.exp(-3 * (self.weights[found].sum() / length + self.bias))))


def features(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, in order."""
    data = (text or "").encode()
    raw = np.frombuffer(data, np.uint8).astype(np.uint64)
    starts, ends, words = split_words(data)
    shapes = _SHAPE_OF_BYTE[raw.astype(np.int64)]
    again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)].astype(np.uint64)
    size = np.minimum((ends - starts) // 3, 7).astype(np.uint64)
    shape = mix(size * 64 + shapes[starts] * 16 + shapes[ends - 1] * 4 + again + np.uint64(1))
    codes = [raw, raw[:-1] << np.uint64(8) | raw[1:] | np.uint64(1 << 32)]
    codes.append(raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:] | np.uint64(1 << 33))
    grams = [mix(np.unique(x)) for x in codes] + [gram_hashes(shape, n) for n in (1, 2, 3)]
    return np.unique(np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int32)


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 6000) -> QualityModel:
    """Fit a model to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    Log count ratios come from all labelled texts.  The hinge-loss weights are
    fitted on the driver to at most ``fit_rows`` of them, chosen by a hash of
    their id.  Null labels are left out.  Without any label every text scores 0.5.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int")).where("quality IS NOT NULL").distinct()
    docs = docs.select("doc_id", "text")
    labelled = packed(_likely(docs, labels), "text")
    counted = labelled.join(labels, "doc_id").select("text", "quality").mapInArrow(_counts, "gram int, good long, bad long")
    counts = np.ones((2, 1 << BITS))
    for gram, good, bad in counted.groupBy("gram").agg(F.sum("good"), F.sum("bad")).collect():
        counts[:, gram] += good, bad
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())

    chosen = docs.join(labels.select("doc_id"), "doc_id", "left_semi").select("doc_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = docs.join(F.broadcast(labels.join(chosen, "doc_id")), "doc_id").orderBy("doc_id", "quality", F.xxhash64("text"))
    table = map_rows(
        sample.select("text", "quality"),
        lambda text, quality: {"found": features(text), "quality": quality},
        "found array<int>, quality int",
    ).toArrow()
    found = [x.values.to_numpy() for x in table["found"]]
    weights, bias = _descend(found, np.where(table["quality"].to_numpy() > 0, 1.0, -1.0), ratios)
    return QualityModel(ratios, weights * ratios, bias)


def _likely(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows whose doc_id has a label, and a few others: a join must follow.

    Looks ids up in a bitmap of their hashes, of 2 MB at every number of labels,
    so that a shuffle for the join moves few texts in vain.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << MAP_BITS))
    parts = labels.select(place.alias("place")).groupBy(F.shiftright("place", 15).alias("part"))
    bits = np.zeros((1 << MAP_BITS - 15, 4096), np.uint8)
    for part, found in parts.agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767))).collect():
        bits[part] = np.frombuffer(found, np.uint8)
    bits = bits.ravel()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["place"].to_numpy()
            yield batch.filter(pa.array(bits[places >> 3] >> (places & 7) & 1 == 1)).select(["doc_id", "text"])

    return docs.withColumn("place", place).mapInArrow(look_up, docs.schema)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for text, quality in row_values(batch):
            counts[int(quality == 0), features(unpacked(text).decode())] += 1
    grams = np.flatnonzero(counts.any(0))
    yield pa.record_batch({"gram": grams.astype(np.int32), "good": counts[0, grams], "bad": counts[1, grams]})


def _descend(
    found: list[np.ndarray], sides: np.ndarray, ratios: np.ndarray, cost: float = 4.0, rounds: int = 20
) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; rows have unit length."""
    weights, bias = np.zeros(1 << BITS), 0.0
    values = [ratios[x] / (np.linalg.norm(ratios[x]) or 1.0) for x in found]
    duals, order = np.zeros(len(found)), np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(found)):
            slope = sides[i] * (weights[found[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - slope / 2, 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * sides[i]
                weights[found[i]] += step * values[i]
                bias += step
                duals[i] = dual
    return weights, bias


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, high for good) of the whole text of each row.

    A null text scores like an empty one; repeated rows are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return map_rows(
        docs, lambda doc_id, text: {"doc_id": doc_id, "score": model.score(text)}, "doc_id long, score double"
    )
