"""Token ids in binary files that can be read document by document.

A file holds ids as little-endian unsigned 32-bit integers in independent
zstandard frames, each with whole documents.  A last, skippable frame is the
seek table of the public seekable format: for each frame its compressed and
decompressed size and a checksum of its content.  A reader opens the table at
the end of the file, then only the frames that hold the documents it wants.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sparkmarts.llm.tables import map_rows, row_values, saved

#: Letters below this code point never change under Unicode normalisation.
LATIN_END = 0x250
FRAME_BYTES = 1 << 20
FILE_CHARS = 32_000_000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "part int, file string, frame int, at long, before long, n_tokens long, doc_id long"


class WordEncoder(dict):
    """Encodes texts with a tokenizer that lowers case and never joins text across white space.

    Maps words to their ids as little-endian 32-bit integers, and remembers up
    to two generations of ``most`` words.  A word of Latin letters is one piece
    for the tokenizer's model and goes straight to it; other words take the
    tokenizer's whole path.
    """

    def __init__(self, definition: bytes, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        written = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin = {i: written(chr(i))[0][0] for i in range(LATIN_END) if chr(i).isalpha()}
        self.most, self.older = most, {}

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            head = word.rstrip(b".,;:!?")
            letters = head.decode().lower()
            if not letters.isalpha() or max(letters) >= chr(LATIN_END):
                ids = _packed_ids(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
            elif head == word:
                ids = _packed_ids([token.id for token in self.model.tokenize(letters.translate(self.latin))])
            else:  # punctuation after a letter is a piece of its own
                ids = self[head] + self[word[len(head) :]]
        self[word] = ids
        return ids


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(2)
def _encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


class FrameWriter:
    """Writes documents to one file and tells where each of them lies."""

    def __init__(self, out):
        self.out, self.frames, self.held, self.size = out, [], [], 0

    def add(self, ids: bytes) -> tuple[int, int]:
        """Append a document; returns its frame and its first byte there."""
        if self.held and self.size + len(ids) > FRAME_BYTES:
            self.flush()
        at = len(self.frames), self.size
        self.held.append(ids)
        self.size += len(ids)
        return at

    def flush(self) -> None:
        data = b"".join(self.held)
        packed = zstandard.compress(data, 3)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self.flush()
        table = b"".join(struct.pack("<3I", *frame) for frame in self.frames)
        self.out.write(struct.pack("<2I", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE))


class FrameReader:
    """Reads single frames of a file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        n, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        self.frames = [*struct.iter_unpack("<3I", file.read_at(12 * n, size - 9 - 12 * n))]
        self.starts = np.concatenate([[0], np.cumsum([f[0] for f in self.frames])]).tolist()

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.frames[i]
        data = zstandard.decompress(self.file.read_at(packed, self.starts[i]), size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int) -> DataFrame:
    """Encode the whole text of each row and write the ids in ascending doc_id order.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer`` is
    the content of a definition file; ``end_id`` closes each document, also an
    empty or null one.  Rows with a null doc_id come first, rows that share one
    are ordered by a hash of their text.  ``folder`` is a path or URI that all
    executors reach.  Returns the index: for each document its file, frame,
    first byte in the frame, number of ids before it in the file, and length.
    A repeated task writes a file of its own name, so the index only names
    complete files.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n = ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / FILE_CHARS) or 1
    closing = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        task = TaskContext.get()
        name = f"{folder}/tokens-{task.partitionId():05d}-{task.taskAttemptId()}.zst"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(os.path.dirname(path))
        encoder, before, rows = _encoder(tokenizer), 0, []
        with store.open_output_stream(path, compression=None) as out:
            writer = FrameWriter(out)
            for batch in (b for group in ([first], batches) for b in group):
                for doc_id, text in row_values(batch):
                    ids = encoder.encode(text) + closing
                    frame, at = writer.add(ids)
                    rows.append((task.partitionId(), name, frame, at, before, len(ids) // 4, doc_id))
                    before += len(ids) // 4
            writer.close()
        kinds = (pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.record_batch(columns, [x.split()[0] for x in _INDEX.split(", ")])

    ordered = docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return saved(ordered.mapInArrow(write, _INDEX), "token-index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are the bytes as stored.  Give any selection of the index's rows to
    ``documents`` to read only their frames.
    """
    return read_documents(index, file_starts(index))


def file_starts(index: DataFrame) -> DataFrame:
    """For each file, the number of ids in all files before it."""
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skip"))


def read_documents(wanted: DataFrame, starts: DataFrame) -> DataFrame:
    """The documents of ``wanted`` index rows, each frame opened once."""
    rows = wanted.join(F.broadcast(starts), "part").withColumn("start", F.col("skip") + F.col("before"))
    rows = rows.select("file", "frame", "at", "n_tokens", "doc_id", "start")
    rows = rows.repartition("file", "frame").sortWithinPartitions("file", "frame", "at")
    last: dict[str, object] = {}

    def read(file: str, frame: int, at: int, n_tokens: int, doc_id: int | None, start: int) -> dict:
        if last.get("file") != file:
            store, path = fs.FileSystem.from_uri(file)
            last.update(file=file, reader=FrameReader(store.open_input_file(path)), frame=None)
        if last["frame"] != frame:
            last.update(frame=frame, data=last["reader"].frame(frame))
        return {"doc_id": doc_id, "start": start, "ids": last["data"][at : at + 4 * n_tokens]}

    return map_rows(rows, read, "doc_id long, start long, ids binary")
