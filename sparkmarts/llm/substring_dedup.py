"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words.  Every word covered by a window whose
word sequence also starts in a document with a smaller id is removed.

1. Each document's windows are represented by short phrases: of the phrases in
   a window, the one with the least hash.  Equal windows pick equal phrases, so
   a passage can only recur where such a phrase recurs, and about one phrase in
   twenty is kept.  Spark counts the documents of each.
2. Documents are dealt out together with the recurring phrases they may hold.
   Each task compiles Aho-Corasick automata over the phrases of its documents,
   a bounded shard at a time, and streams the documents through them to locate
   every occurrence.
3. Windows represented by a located phrase are compared by a 64-bit hash of
   their whole word sequence: Spark finds the first document of each, and
   returns the covered positions to the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.rolling import gram_hashes, split_words, window_minima
from sparkmarts.llm.tables import map_rows, packed, per_key, row_values, saved, unpacked

PHRASE_WORDS = 8
SHARD_BYTES = 4_000_000


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Documents without the passages that a smaller ``doc_id`` already holds.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the
    words left, joined by one space).  Words are runs of characters other than
    ASCII white space, compared unchanged.  A null text counts as empty; rows
    that share a doc_id are one document, which keeps what its own rows share,
    and a null doc_id loses nothing.
    ``window`` must be over 8 words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Both joins below use the same two columns, so that they share one shuffle of
    # the texts.  The second tells rows apart that share a doc_id.
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("key"), F.hash("text").alias("content"), "doc_id", "text")
    keyed, keys = packed(docs, "text"), ["key", "content"]
    phrases = docs.where("doc_id IS NOT NULL").select("doc_id", "content", "text")
    phrases = saved(phrases.mapInArrow(_phrases(window), "phrase long, doc_id long, content int"), "phrases")
    recurring = per_key(phrases, "phrase", F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    held = phrases.join(recurring.where("first < last").select("phrase"), "phrase")
    held = held.groupBy(F.col("doc_id").alias("key"), "content").agg(F.collect_set("phrase").alias("phrases"))
    held = keyed.join(held, keys).select("doc_id", "content", "text", "phrases")
    windows = held.mapInArrow(_windows(window), "window long, doc_id long, content int, start int")

    first = per_key(windows, "window", F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    covered = windows.join(first.where("first < last"), "window").where("doc_id > first")
    covered = covered.groupBy(F.col("doc_id").alias("key"), "content").agg(F.collect_set("start").alias("starts"))
    return map_rows(
        keyed.join(covered, keys, "left").select("doc_id", "text", "starts"), _cut(window), "doc_id long, n_words long, n_removed long, kept string"
    )


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
            for doc_id, content, text in row_values(batch):
                words = split_words((text or "").encode())[2]
                if len(words) >= window:
                    grams = gram_hashes(words, PHRASE_WORDS)
                    picked = np.unique(grams[window_minima(grams, window - PHRASE_WORDS + 1)])
                    found.append(picked)
                    ids.append(np.full((len(picked), 2), (doc_id, content)))
            doc_ids, contents = np.concatenate(ids).T.copy()
            yield pa.record_batch({"phrase": np.concatenate(found).view(np.int64), "doc_id": doc_ids, "content": contents.astype(np.int32)})

    return run


def _windows(window: int):
    """Locate recurring phrases; emit the windows that they represent."""

    def shard(docs: list[tuple]) -> pa.RecordBatch:
        automaton, read = ahocorasick.Automaton(), []
        for *own, data, phrases in docs:
            words = data.split()
            hashes = split_words(data)[2]
            grams = gram_hashes(hashes, PHRASE_WORDS)
            for at in np.flatnonzero(np.isin(grams, np.array(phrases, np.int64).view(np.uint64))):
                phrase = b" ".join(words[at : at + PHRASE_WORDS]).decode()
                automaton.add_word(f" {phrase} ", True)
            read.append((own, words, hashes, grams))
        automaton.make_automaton()
        found, ids, starts = [], [], []
        for own, words, hashes, grams in read:
            words = [x.decode() for x in words]
            ends = np.cumsum([len(x) + 1 for x in words])
            hits = np.fromiter((end for end, _ in automaton.iter(f" {' '.join(words)} ")), np.int64)
            located = np.zeros(len(grams), bool)
            located[np.searchsorted(ends, hits) - PHRASE_WORDS + 1] = True
            at = np.flatnonzero(located[window_minima(grams, window - PHRASE_WORDS + 1)])
            found.append(gram_hashes(hashes, window)[at])
            ids.append(np.full((len(at), 2), own))
            starts.append(at.astype(np.int32))
        doc_ids, contents = np.concatenate(ids).T.copy()
        columns = {"window": np.concatenate(found).view(np.int64), "doc_id": doc_ids, "content": contents.astype(np.int32)}
        return pa.record_batch(columns | {"start": np.concatenate(starts)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            for doc_id, content, text, phrases in row_values(batch):
                docs.append((doc_id, content, unpacked(text), phrases))
                size += len(docs[-1][2])
                if size >= SHARD_BYTES:
                    yield shard(docs)
                    docs, size = [], 0
        if docs:
            yield shard(docs)

    return run


def _cut(window: int):
    def cut(doc_id: int | None, text: bytes | None, starts: list[int] | None) -> dict:
        words = unpacked(text).split()
        gone = np.zeros(len(words) + 1, np.int32)
        np.add.at(gone, starts or [], 1)
        np.subtract.at(gone, np.array(starts or [], np.int64) + window, 1)
        keep = np.cumsum(gone)[:-1] == 0
        kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
        return {"doc_id": doc_id, "n_words": len(words), "n_removed": int((~keep).sum()), "kept": kept.decode()}

    return cut
