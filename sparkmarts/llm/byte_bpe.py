"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Documents are dealt into buckets.  Each bucket splits its texts into words
(pre-tokens) and sends its distinct ones, packed by hash, to the task that owns
them; that task encodes every distinct word of the corpus once and answers all
buckets.  Each bucket then puts its words' ids back in their positions.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.rolling import mix, run_hashes
from sparkmarts.llm.tables import packed, row_values

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER, _BLANK, _OTHER = range(4)
BUCKET_BYTES = 8_000_000
STRETCH = 1_000_000


@cache
def _classes() -> np.ndarray:
    """Class of every code point, as the split pattern's own engine sees it."""
    points = np.arange(0x110000, dtype="<u4")
    text = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    found = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_BLANK, r"\s+")):
        for m in regex.finditer(pattern, text):
            found[np.frombuffer(m[0].encode("utf-32-le"), np.uint32)] = kind
    return found


def word_starts(points: np.ndarray) -> np.ndarray:
    """Where each match of ``PATTERN`` begins in an array of code points."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _classes()[points]
    starts = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    blank = kinds == _BLANK
    # The last blank before other text stands alone, or joins it if it is a space.
    last = np.flatnonzero(blank[:-1] & ~blank[1:])
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    # An apostrophe that begins a match takes the letters of a contraction with it.
    for at in np.flatnonzero((points[:-1] == 39) & starts[:-1]):
        pair = bytes(np.minimum(points[at + 1 : at + 3], 255).astype(np.uint8))
        size = 1 if pair[:1] in (b"s", b"t", b"m", b"d") else 2 if pair in (b"re", b"ve", b"ll") else 0
        if size:
            starts[at + 1] = False
            if at + size + 1 < n:
                starts[at + size + 1] = True
    return np.flatnonzero(starts)


@lru_cache(4)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder for the contents of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


@lru_cache(4)
def token_bytes(ranks: bytes) -> pa.BinaryArray:
    """The bytes of each token id, at the place of the id."""
    known = {int(b): base64.b64decode(a) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())


def _pack(parts: list[np.ndarray] | list[bytes]) -> bytes:
    sizes = np.array([len(x) for x in parts], "<u4")
    body = b"".join(parts) if parts and isinstance(parts[0], bytes) else np.concatenate([*parts, []]).astype("<u4").tobytes()
    return zstandard.compress(np.uint32(len(parts)).tobytes() + sizes.tobytes() + body, 3)


def _unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    return np.frombuffer(data, "<u4", n, 4), data[4 + 4 * n :]


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and 64-bit hashes of a text's words; hashes are taken a stretch of words at a time."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts = word_starts(points)
    ends, hashes = np.append(starts, len(points))[1:], [np.zeros(0, np.uint64)]
    for part in np.split(np.arange(len(starts)), np.searchsorted(starts, np.arange(STRETCH, len(points), STRETCH))):
        if len(part):
            first = starts[part[0]]
            codes = mix(points[first : ends[part[-1]]].astype(np.uint64))
            hashes.append(run_hashes(codes, starts[part] - first, ends[part] - first))
    return starts, np.concatenate(hashes)


def _owned(hashes: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Distinct hashes in order, divided among their owners."""
    owners = hashes % np.uint64(n)
    for owner in np.unique(owners).tolist():
        yield owner, np.flatnonzero(owners == owner)


def encode(
    docs: DataFrame,
    ranks: bytes,
    bucket_bytes: int = BUCKET_BYTES,
    owners: int | None = None,
    finish: Callable[[pa.Table], pa.Table] | None = None,
    schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """Token ids of the whole text of each row, without special tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``ranks`` is the
    content of a rank file.  Returns ``doc_id`` and ``ids`` (an array, empty for
    an empty or null text), one row per input row; repeated rows, and rows
    without a doc_id, are encoded each.  ``finish`` may turn the ids of a bucket
    into other columns of ``schema`` in the same task.

    A bucket holds about ``bucket_bytes`` of text, so tasks need the same memory
    at every size of the corpus; a text longer than that needs about 20 bytes of
    memory a character.  Distinct words are shared among ``owners`` tasks, by
    default the session's number of shuffle partitions.
    """
    n = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bucket_bytes) or 1
    bucket = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(buckets)).cast("int").alias("bucket")
    texts = docs.select(bucket, F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = packed(texts, "text").repartition(buckets, "bucket")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict[int, str]] = {}
        for batch in batches:
            for b, packed in row_values(batch.select(["bucket", "text"])):
                text, known = zstandard.decompress(packed).decode(), found.setdefault(b, {})
                starts, hashes = _words(text)
                ends = np.append(starts, len(text))[1:]
                hashes, firsts = np.unique(hashes, return_index=True)
                for h, a, z in zip(hashes.tolist(), starts[firsts].tolist(), ends[firsts].tolist(), strict=True):
                    if h not in known:
                        known[h] = text[a:z]
        for b, known in found.items():
            hashes = np.sort(np.fromiter(known, np.uint64, len(known)))
            for owner, at in _owned(hashes, n):
                own = _pack([known[h].encode() for h in hashes[at].tolist()])
                yield pa.record_batch({"owner": pa.array([owner], pa.int32()), "bucket": pa.array([b], pa.int32()), "words": [own]})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        encoding = encoder(ranks)
        for batch in batches:
            for owner, b, packed in row_values(batch):
                sizes, body = _unpack(packed)
                ends, ids = np.cumsum(sizes).tolist(), []
                for a, z in zip([0, *ends], ends, strict=False):
                    word = body[a:z]
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32)
                    ids.append(known[word])
                yield pa.record_batch({"owner": pa.array([owner], pa.int32()), "bucket": pa.array([b], pa.int32()), "ids": [_pack(ids)]})

    asked = texts.mapInArrow(ask, "owner int, bucket int, words binary").repartition(n, "owner")
    answers = asked.mapInArrow(answer, "owner int, bucket int, ids binary")
    together = texts.groupBy("bucket").cogroup(answers.groupBy("bucket"))
    return together.applyInArrow(lambda x, y: finish(_reassemble(x, y, n)) if finish else _reassemble(x, y, n), schema)


def _reassemble(texts: pa.Table, answers: pa.Table, n: int) -> pa.Table:
    """Put the ids of each word in the places where the word stands.

    An owner answers in the order of the words' hashes, which the bucket finds
    again in its texts.
    """
    words = [_words(zstandard.decompress(x.as_py()).decode())[1] for x in texts["text"]]
    hashes = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    answered = dict(zip(answers["owner"].to_pylist(), answers["ids"], strict=True))
    sizes, firsts = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    ids, before = [np.zeros(0, np.int32)], 0
    for owner, at in _owned(hashes, n):
        size, body = _unpack(answered[owner].as_py())
        sizes[at], firsts[at] = size, before + np.cumsum(size, dtype=np.int64) - size
        ids.append(np.frombuffer(body, "<i4"))
        before += len(ids[-1])
    ids, parts = np.concatenate(ids), [np.zeros(0, np.int32)]
    for found in words:
        found = np.searchsorted(hashes, found)
        size = sizes[found]
        ends = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(firsts[found] - ends + size, size)
        parts.append(ids[at])
    offsets = np.cumsum([len(x) for x in parts]).astype(np.int32)
    return pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(offsets, np.concatenate(parts))})


def decode(ids: pa.ListArray, ranks: bytes) -> pa.BinaryArray:
    """The bytes that each list of token ids stands for, joined from the table of token bytes."""
    return join_tokens(ids, token_bytes(ranks), b"")


def join_tokens(ids: pa.ListArray, table: pa.Array, between: bytes | str) -> pa.Array:
    """Look every id up in a table and join the entries of each list."""
    found = table.take(ids.flatten())
    offsets = ids.offsets.to_numpy()
    return pc.binary_join(pa.ListArray.from_arrays(offsets - offsets[0], found), between)
