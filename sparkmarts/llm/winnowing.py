"""Winnowed fingerprints of texts, and pairs of neighbouring documents.

A fingerprint keeps, of every window of consecutive character k-grams, the one
with the least hash (the rightmost of equals) and its position.  Any passage of
``window + gram - 1`` characters that two texts share therefore shares at least
one hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmarts.llm.rolling import gram_hashes, mix, window_minima
from sparkmarts.llm.tables import row_values

BUCKET_CHARS = 8_000_000


def winnow(text: str | None, gram: int = 10, window: int = 21) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of a text's fingerprint, in order of position.

    By default any shared passage of 30 characters, about a short sentence, shows.
    A text shorter than one k-gram is hashed whole; an empty or null one has none.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = gram_hashes(mix(points.astype(np.uint64) + np.uint64(1)), max(1, min(gram, len(points))))
    at = np.unique(window_minima(hashes, window))
    return (hashes[at] >> np.uint64(32)).astype(np.uint32), at


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two fingerprints have in common; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def written(found: tuple[np.ndarray, np.ndarray]) -> str:
    """A fingerprint as text: ``hash:position`` in hexadecimal, comma-joined."""
    return ",".join(f"{h:08x}:{p:x}" for h, p in zip(*(x.tolist() for x in found), strict=True))


def with_next(docs: DataFrame, work: Callable[[Iterator[tuple]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``work`` over documents in descending doc_id, each followed by the next one.

    ``work`` gets an iterator of (starts, doc_id, text) for each run of documents
    and returns rows.  A run's last entry only serves as the next one of the
    entry before it.  Runs are ranges of doc_id of about ``BUCKET_CHARS``
    characters; the first document of a range is also sent to the range above,
    and the first of all to the last range, so texts are shuffled once.  A null
    doc_id comes last; rows that share a doc_id are ordered by their text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float(2**63))))
    n = ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_CHARS) or 1
    marks = docs.agg(F.percentile_approx("key", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    edges = [-float("inf"), *(sorted(set(marks)) or [0.0]), float("inf")]
    ranges = Bucketizer(splits=edges, inputCol="key", outputCol="range").transform(docs)

    heads = sorted(ranges.groupBy("range").agg(F.max("key").alias("key")).collect(), reverse=True)
    above = [(heads[i].key, heads[i - 1].range) for i in range(len(heads))]
    if not above:
        return docs.sparkSession.createDataFrame([], schema)
    guests = docs.sparkSession.createDataFrame(above, "key double, range double")
    guests = docs.join(F.broadcast(guests), "key").select("range", F.lit(1).alias("guest"), "key", "doc_id", "text")
    runs = ranges.select("range", F.lit(0).alias("guest"), "key", "doc_id", "text").union(guests)
    runs = runs.repartition("range").sortWithinPartitions("range", "guest", F.desc("key"), F.desc("doc_id"), F.xxhash64("text"))
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last = None
            for batch in batches:
                for where, guest, _, doc_id, text in row_values(batch):
                    if not (guest and last == (where, 1)):  # of guests with one id the first counts
                        yield last is None or last[0] != where, doc_id, text
                    last = (where, guest)

        out = []
        for row in work(rows()):
            out.append(row)
            if len(out) == 500:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        yield pa.RecordBatch.from_pylist(out, arrow)

    return runs.mapInArrow(run, schema)


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprints of each document and of an edited version made from the next one.

    Takes ``doc_id`` and ``text``; ``edit(text, next_text)`` makes the edited
    version.  The next document is the one with the next smaller doc_id, after
    the last the first.  Returns one row per input row: ``doc_id``, ``text``,
    ``edited``, the ``fingerprint`` of both (see ``written``), and the likeness
    of the document's fingerprint to the edited one and to the next document's.
    A null text counts as empty.
    """

    def work(rows: Iterator[tuple]) -> Iterator[dict]:
        before = None
        for starts, doc_id, text in rows:
            own = winnow(text)
            if not starts:
                edited = edit(before[1], text)
                changed = winnow(edited)
                yield {
                    "doc_id": before[0],
                    "text": before[1],
                    "edited": edited,
                    "fingerprint": written(before[2]),
                    "edited_fingerprint": written(changed),
                    "near_edited": likeness(before[2][0], changed[0]),
                    "near_next": likeness(before[2][0], own[0]),
                }
            before = (doc_id, text, own)

    return with_next(
        docs,
        work,
        "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
