"""Language identification by rank-order n-gram profiles.

A profile is a list of the most frequent character n-grams (one to three
letters, words padded by a blank), most frequent first.  A document takes the
language whose profile its own is nearest to: the out-of-place distance adds up
how far each n-gram's rank lies from its rank in the profile, or the profile's
length where it is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmarts.llm.tables import row_values, saved

Profiles = dict[str, np.ndarray]


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str | None) -> np.ndarray:
    """All n-grams of one to three characters, 21 bits a character, repeats included."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    if not letters.any():
        return np.zeros(0, np.int64)
    points = np.concatenate([[32], np.where(letters, points, 32), [32]]).astype(np.int64)
    blank = points == 32
    points = points[~(blank & np.concatenate([[False], blank[:-1]]))]
    pairs = points[:-1] << 21 | points[1:]
    return np.concatenate([points[points != 32], pairs, pairs[:-1] << 21 | points[2:]])


def ranked(found: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by code."""
    values, counts = np.unique(found, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = 400) -> Profiles:
    """A profile for each value of ``lang``, from the whole ``text`` of all rows.

    Rows with a null language or without letters teach nothing.  Tasks count
    n-grams by language before Spark adds them up; only the profiles reach the
    driver, ``size`` numbers for each language.
    """
    counted = labelled.where("lang IS NOT NULL").select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long")
    totals = saved(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "profiles")
    tops = [
        totals.where(F.col("lang") == row.lang).orderBy(F.desc("n"), "gram").limit(size)
        for row in totals.select("lang").distinct().collect()
    ]
    rows = reduce(DataFrame.union, tops).collect() if tops else []
    profiles: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r.lang, -r.n, r.gram)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(found) for lang, found in profiles.items()}


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        size = 0
        for lang, text in row_values(batch):
            found.setdefault(lang, []).append(grams(text))
            size += len(found[lang][-1])
            if size > 4_000_000:
                yield from _totals(found)
                found, size = {}, 0
        yield from _totals(found)


def _totals(found: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for lang, parts in found.items():
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.record_batch({"lang": pa.array([lang] * len(values), pa.string()), "gram": values, "n": counts})


def classify(text: str | None, profiles: Profiles, size: int = 400) -> tuple[str, float]:
    """The nearest language and a score: 1 minus the distance as a share of the largest.

    Without letters, or without profiles, the language is ``und`` and the score
    0.  Ties go to the language first in code point order.
    """
    own = ranked(grams(text), size)
    if not len(own) or not profiles:
        return "und", 0.0
    order = np.argsort(own)
    places, codes = np.arange(len(own))[order], own[order]
    best = ("und", np.inf)
    for lang, profile in sorted(profiles.items()):
        at = np.minimum(np.searchsorted(codes, profile), len(codes) - 1)
        shared = codes[at] == profile
        off = np.abs(places[at] - np.arange(len(profile)))[shared].sum() + size * (len(own) - shared.sum())
        if off < best[1]:
            best = (lang, off)
    return best[0], 1 - float(best[1]) / (size * len(own))


def identify(docs: DataFrame, profiles: Profiles, keep: tuple[str, ...] = ("doc_id",), size: int = 400) -> DataFrame:
    """The columns in ``keep``, with ``lang_pred`` and ``score`` (0 to 1) for each row's whole text.

    A text that is null, empty or without letters is ``und`` with score 0;
    repeated rows are identified each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classify(text, profiles, size) for (text,) in row_values(batch.select(["_text"]))]
            columns = [*(batch[name] for name in keep), pa.array([x[0] for x in found], pa.string())]
            yield pa.record_batch([*columns, pa.array([x[1] for x in found], pa.float64())], [*keep, "lang_pred", "score"])

    kept = docs.select(*keep, F.col("text").alias("_text"))
    schema = StructType(kept.schema.fields[:-1]).add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(run, schema)
