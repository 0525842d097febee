"""SimHash fingerprints and near-duplicate groups within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.components import connected_components
from sparkmarts.llm.tables import map_rows, per_key, row_values, saved

#: A bucket with more fingerprints than this is compared in pieces of this size.
PIECE = 2048


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4, spare_blocks: int = 3) -> DataFrame:
    """Group documents whose fingerprints link up at ``max_bits`` or fewer bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links.  A text without
    words, or null, has fingerprint zero and links like any other.  Rows that
    share a doc_id bring the groups of their fingerprints together.  Null doc_ids
    never name a component that has another id.

    Equal fingerprints are collapsed first.  The 64 bits are cut into
    ``max_bits + spare_blocks`` blocks; two close fingerprints agree on at least
    ``spare_blocks`` of them, so joining on every choice of that many blocks
    finds all close pairs while random ones rarely meet.  In each bucket the
    distance is verified, and only a spanning forest of the links leaves the
    task, never all pairs.  Tables of fingerprints are joined by shuffles; broadcast,
    each would pass through the driver's memory.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = saved(map_rows(docs, _fingerprint(shingle), "doc_id long, bits long"), "simhash")
    distinct = per_key(prints, "bits", F.min("doc_id").alias("first"))
    groups = connected_components(close_pairs(distinct.where("first IS NOT NULL"), max_bits, spare_blocks))
    named = distinct.join(groups.hint("merge"), F.col("first") == F.col("node"), "left")
    named = named.select("bits", F.coalesce("component", "first").alias("component_id"))
    return prints.join(named.hint("merge"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The majority of each bit over the XXH64 (seed 42) of all word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in parts), ">u8", len(parts))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprint(shingle: int):
    return lambda doc_id, text: {
        "doc_id": doc_id,
        "bits": int(np.uint64(fingerprint(text, shingle)).astype(np.int64)),
    }


def close_pairs(prints: DataFrame, max_bits: int, spare_blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``first`` ids whose distinct ``bits`` are close."""
    edges = np.linspace(0, 64, max_bits + spare_blocks + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(sum(c)).astype(np.int64)) for c in combinations(blocks, spare_blocks)]
    keys = F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))
    keyed = prints.select("bits", "first", F.posexplode(keys).alias("choice", "block"))
    keyed = keyed.select(F.xxhash64("choice", "block").alias("bucket"), "bits", "first")

    sizes = per_key(keyed, "bucket", F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE)
    shared = keyed.join(sizes.hint("merge"), "bucket").withColumn("piece", F.pmod(F.xxhash64("bits"), pieces))
    other = F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other")
    tiles = shared.select("bucket", "bits", "first", "piece", other)
    tiles = tiles.select("bucket", F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "piece", "bits", "first")
    tiles = tiles.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
    return tiles.mapInArrow(_forests(max_bits), "a long, b long").distinct()


def _forests(max_bits: int):
    """Spanning forests of the close pairs in each tile; rows come sorted by tile."""

    def forest(bits: np.ndarray, side: np.ndarray | None) -> Iterator[tuple[int, np.ndarray]]:
        left = np.arange(len(bits))
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
                if side is not None:
                    near &= side[left] != side[at]
                if near.any():
                    yield at, left[near]
                    queue.extend(left[near])
                    left = left[~near]

    def tile(key: tuple, rows: list[tuple]) -> Iterator[tuple[int, int]]:
        bits = np.array([r[1] for r in rows], np.int64).view(np.uint64)
        side = np.array([r[0] for r in rows]) if key[1] != key[2] else None
        for at, near in forest(bits, side):
            for other in near:
                yield rows[at][2], rows[other][2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, links = None, [], []
        for batch in batches:
            for *now, piece, bits, first in row_values(batch):
                if now != key:
                    links += tile(key, rows) if rows else []
                    key, rows = now, []
                rows.append((piece, bits, first))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])
            links = []
        links = [*tile(key, rows)] if rows else []
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run
