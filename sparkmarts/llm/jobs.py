"""Runnable corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.llm.byte_bpe import decode, encode, join_tokens, token_bytes
from sparkmarts.llm.language import identify, learn_profiles
from sparkmarts.llm.main_text import extract_main_text
from sparkmarts.llm.manifest import folded, manifest, row_digest, siblings
from sparkmarts.llm.mixing import mix_sources
from sparkmarts.llm.neighbours import nearest
from sparkmarts.llm.quality import fit_quality, score_quality
from sparkmarts.llm.secret_scan import find_secrets
from sparkmarts.llm.simhash import simhash_groups
from sparkmarts.llm.substring_dedup import remove_repeated_passages
from sparkmarts.llm.token_files import read_tokens, write_token_files
from sparkmarts.llm.whitening import whiten
from sparkmarts.llm.winnowing import compare_with_next
from sparkmarts.workspace import Workspace


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    found = remove_repeated_passages(read(spark, folder, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_groups(read(spark, folder, "documents"), shingle=4, max_bits=4)


def _remainder(doc_id: str, n: int):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of a third of them are never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_quality(docs.where(~held_out), read(spark, folder, "labels"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    return mix_sources(read(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document; a document's source is its owner."""
    found = find_secrets(read(spark, folder, "documents"), owner="source", repository="doc_id")

    def joined(kept):
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def kind(name: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")

    found = found.withColumn("spans", F.coalesce("spans", F.from_json(F.lit("[]"), found.schema["spans"].dataType)))
    base = F.filter("spans", lambda s: s["kind"] != "owned")
    return found.select(
        "doc_id",
        *(kind(name).alias(f"n_{name}") for name in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["example"])).cast("long").alias("n_example"),
    )


def winnowed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and how near it is to an edited copy and to the next one.

    The edited copy has its last third replaced by the beginning of the next document.
    """

    def edit(text: str, following: str) -> str:
        n = len(text) // 3
        return text[: len(text) - n] + following[:n]

    found = compare_with_next(read(spark, folder, "documents"), edit)
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def byte_bpe(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return token_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    def digest(encoded: pa.Table) -> pa.Table:
        numbers = pa.array(map(str, range(len(token_bytes(ranks)))))
        parts = []
        for batch in encoded.to_batches(max_chunksize=256):
            ids = batch["ids"]
            columns = [batch["doc_id"], pc.list_value_length(ids).cast("int64")]
            for texts in (join_tokens(ids, numbers, ","), decode(ids, ranks)):
                columns.append(pa.array([sha256(x.as_buffer()).hexdigest() for x in texts], pa.string()))
            parts.append(pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]))
        return pa.Table.from_batches(parts)

    return encode(docs, ranks, finish=digest, schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and read every document back."""
    out = Workspace.for_run(spark, "tokens").path("files")
    index = write_token_files(read(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json", tokenizers), 2)
    found = read_tokens(index)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector on the four main components, one row a component."""
    found = whiten(read(spark, folder, "embeddings"), components=4)
    explained = F.array(*[F.lit(x) for x in found.explained])
    rows = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle root of the documents, with a proof of each.

    As a test of the proofs, a third of the documents is checked with its text in
    lower case; those that this alters don't lead to the root.
    """
    fields = ("doc_id", "source", "lang", "n_chars")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.when(_remainder("doc_id", 3) == 0, row_digest(*fields, lower))
    docs = read(spark, folder, "documents")
    found = manifest(docs, "lang", "doc_id", row_digest(*fields, "text"), altered.alias("altered"))
    found = found.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), "proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, without menus, adverts and comments."""
    found = extract_main_text(read(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
