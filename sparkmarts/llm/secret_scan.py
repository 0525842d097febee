"""Find credentials in texts and tell live ones from widely copied examples.

Patterns find candidates: assignments to secret-sounding names, access key ids,
long hexadecimal runs and other long mixed tokens.  Each candidate's value is
hashed, and the corpus is asked how many owners and repositories hold it.  A
value that several of both hold in different texts is an example from a manual or
a template; any other looks live, however often its text was copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.tables import per_key, saved

#: Kind, pattern, group that holds the value, and its least length.
BASE = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Found besides these: long tokens that mix cases and digits, unless they are examples.
OWNED = ("owned", r"[A-Za-z0-9+/_=-]{24,}", 0, 24)
_SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: bigint>>"


def spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches, in code points, whose value is long enough.

    Positions are running totals over the matches and the texts between them.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit")
    )
    none = F.from_json(F.lit("[]"), _SPANS)

    def add(state: Column, part: Column) -> Column:
        hit = part["hit"]
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(hit), F.lit(0))
        value = F.regexp_extract(hit, pattern, group)
        keep = F.length(value) >= least
        if kind == OWNED[0]:
            keep &= value.rlike("[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]")
        one = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(value).alias("value"),
        )
        found = F.when(keep, F.concat(state["found"], F.array(one))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    found = F.aggregate(parts, first, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, owner: str, repository: str, example_owners: int = 2, example_repositories: int = 2) -> DataFrame:
    """Credentials in the whole text of each row, with a verdict from the corpus.

    Takes ``doc_id``, ``text`` and the two named columns.  Returns one row per
    input row: ``doc_id``, ``row_key`` (a hash of doc_id and text) and ``spans``,
    an array of (start, rank, end, kind, owners, repositories, example), ordered
    by start and kind, end exclusive.  ``example`` is true if at least
    ``example_owners`` distinct owners and ``example_repositories`` distinct
    repositories hold the value.  Equal texts count once, for the one of their
    owners that holds most texts with the value.  A null owner counts as one of
    its own.  A null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = [spans(text, i, *kind) for i, kind in enumerate(BASE)]
    more = spans(text, len(BASE), *OWNED)
    found = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("copied"), F.xxhash64(F.col(owner)).alias("owner"),
        F.xxhash64(F.col(repository)).alias("repository"), F.concat(*base).alias("base"), more.alias("more"),
    )
    clear = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = found.select("doc_id", "row_key", "copied", "owner", "repository", F.concat("base", clear).alias("found"))
    found = saved(found, "secrets")

    one = found.select("row_key", "copied", "owner", "repository", F.explode("found").alias("span"))
    one = one.withColumn("value", F.col("span.value"))
    held = one.groupBy("value", "copied", "owner").agg(F.min("repository").alias("repository"))
    held = held.withColumn("holder", F.xxhash64("value", "owner"))
    texts = per_key(held, "holder", F.count("*").alias("texts"))
    most = F.min(F.struct(-F.col("texts"), "owner", "repository")).alias("at")
    once = held.join(texts, "holder").groupBy("value", "copied").agg(most).select("value", "at.owner", "at.repository")
    counts = (F.count_distinct(name).alias(many) for name, many in (("owner", "owners"), ("repository", "repositories")))
    spread = per_key(once, "value", *counts)
    example = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_repositories)
    judged = one.select("row_key", "span", "value").join(spread, "value").withColumn("example", example)
    judged = judged.where(~(F.col("example") & (F.col("span.kind") == OWNED[0])))
    fields = ["span.start", "span.rank", "span.end", "span.kind", "owners", "repositories", "example"]
    judged = judged.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("spans"))
    return found.select("doc_id", "row_key").join(judged, "row_key", "left").select("doc_id", "row_key", "spans")


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """Replace spans by a mark; overlapping ones are replaced together."""
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        apart = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["done"] == ""))
        done = F.when(apart, F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, first, cut, rest)).otherwise(text)
