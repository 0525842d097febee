"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes a session, the documents its predecessor kept, and the folder
that holds the tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.llm.byte_bpe import encode
from sparkmarts.llm.jobs import read, tokenizer_file
from sparkmarts.llm.language import identify, learn_profiles
from sparkmarts.llm.mixing import mix_sources
from sparkmarts.llm.secret_scan import find_secrets, redact
from sparkmarts.llm.simhash import simhash_groups
from sparkmarts.llm.tables import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or unlike every known language; fill in null languages.

    Where no document names its language, all with letters stay as they are.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = identify(docs, profiles, keep=COLUMNS)
    found = found.where("lang_pred <> 'und' AND score >= 0.1")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat a doc_id are one document; rows without a doc_id all stay.
    """
    groups = simhash_groups(docs, shingle=4, max_bits=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL")).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live by a mark; copied examples stay."""
    found = find_secrets(docs, owner="source", repository="doc_id")
    live = F.filter("spans", lambda span: ~span["example"])
    live = found.select("row_key", live.alias("live")).where(F.size("live") > 0).dropDuplicates(["row_key"])
    marked = docs.select(*COLUMNS).withColumn("row_key", F.xxhash64("doc_id", "text")).join(live, "row_key", "left")
    text = F.when(F.col("live").isNotNull(), redact(F.col("text"), F.col("live"))).otherwise(F.col("text"))
    marked = marked.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return marked.select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights.

    Rows that share a doc_id are all repeated as often as the one taken most.
    """
    taken = mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2).where("copies > 0")
    taken = taken.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    repeated = docs.select(*COLUMNS).join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix; none for a null or empty text, repeated rows each."""
    return encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixture", mixed),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each stage's result is written before the next reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
