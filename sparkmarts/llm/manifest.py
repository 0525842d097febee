"""Merkle manifest of a data set: one root digest, and a proof for every row.

Rows are leaves.  Those of one tree stand in order, every eight consecutive
nodes become the digest of their digests, and so on until one is left; the
roots of all trees form one more tree of the same kind.  A node's place,
written in base eight, says where it stands in each run.  Within blocks of
``BLOCK`` nodes these digits are grouped away one after the other, each run
nested in its parent; opening the runs again gives every node its siblings.
Only whole blocks are joined with what lies above them.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.tables import numbered, saved

RUN = 8
DIGITS = 3
BLOCK = RUN**DIGITS


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values: ``-`` for null, else the UTF-8 length, a colon and the text."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[field(F.col(v) if isinstance(v, str) else v) for v in values])


def _digests(run: Column) -> Column:
    return F.array_join(F.transform(run, lambda node: node["digest"]), "")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row a block: its digest, and its nodes in runs within runs."""
    digits = [f"digit_{i}" for i in range(DIGITS)]
    places = [(F.floor(F.col("at") / RUN**i) % RUN).cast("int").alias(d) for i, d in enumerate(digits)]
    block = F.floor(F.col("at") / BLOCK).alias("block")
    found = nodes.select("tree", "n", block, *places, "digest", F.col("item").alias("below")).repartition("tree", "block")
    for i, digit in enumerate(digits):
        found = found.groupBy("tree", "n", "block", *digits[i + 1 :]).agg(
            F.array_sort(F.collect_list(F.struct(digit, "digest", "below"))).alias("below")
        )
        # A node that is alone in its tree is the tree's root already.
        run = F.when(F.col("n") > RUN**i, digest(_digests(F.col("below")))).otherwise(F.col("below")[0]["digest"])
        found = found.withColumn("digest", run)
    return found


def _proofs(nodes: DataFrame, most: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item``, ``proof`` and ``roots`` of each node; ``most`` is the size of the largest tree.

    ``above`` returns the same for nodes that are alone in their tree.
    """
    if most <= 1:
        return above(nodes)
    blocks = saved(_nested(nodes), "blocks")
    upper = blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest", F.struct("tree", "block").alias("item")
    )
    upper = _proofs(upper, ceil(most / BLOCK), above).select("item.tree", "item.block", "proof", "roots")
    rows = blocks.join(upper, ["tree", "block"]).select("n", "below", "proof", "roots")
    for i in reversed(range(DIGITS)):
        rows = rows.select("n", "proof", "roots", F.col("below").alias("run"), F.posexplode("below").alias("place", "node"))
        before, after = F.slice("run", F.lit(1), F.col("place")), F.slice("run", F.col("place") + 2, F.lit(RUN))
        step = F.array(F.struct(_digests(before).alias("before"), _digests(after).alias("after")))
        proof = F.when(F.col("n") > RUN**i, F.concat(step, "proof")).otherwise(F.col("proof"))
        rows = rows.select("n", proof.alias("proof"), "roots", F.col("node.below").alias("below"))
    return rows.select(F.col("below").alias("item"), "proof", "roots")


def manifest(rows: DataFrame, tree: str, order: str, leaf: Column, *more: Column) -> DataFrame:
    """Prove that each row belongs to the data set.

    ``leaf`` is the row's digest (see ``row_digest``), ``tree`` the text column
    whose values have a tree each, ordered by their bytes with null first.
    Within a tree rows stand by ``order``, null first, then by digest; so the
    order in which rows arrive doesn't matter, and rows repeated in full are
    leaves of their own.

    Returns ``order``, ``leaf``, the columns ``more``, ``subroot`` (the tree's
    root), ``root`` and ``proof``: for every level from the leaf up to the root
    the digests ``before`` and ``after`` the row's own node.  An empty table
    gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), tree), F.lit("-"))  # null first, and never equal to a text
    leaves = rows.select(key.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"), F.struct(F.lit(0), *more).alias("more"))
    leaves, most = numbered(leaves, "tree", "key", "digest")
    leaves = leaves.select("tree", "at", "n", "digest", F.struct("key", F.col("digest").alias("leaf"), "more").alias("item"))

    def whole(roots: DataFrame) -> DataFrame:
        return roots.select("item", F.expr("array() :: array<struct<before: string, after: string>>").alias("proof"), F.array("digest").alias("roots"))

    def trees(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("item", "digest").alias("item"))
        nodes, n = numbered(nodes, "tree", "name")
        found = _proofs(nodes.drop("name"), n, whole)
        return found.select("item.item", "proof", F.concat(F.array("item.digest"), "roots").alias("roots"))

    found = _proofs(leaves, most, trees)
    return found.select(
        F.col("item.key").alias(order), "item.leaf", F.col("item.more.*"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof"
    ).drop("col1")


def folded(leaf: Column, proof: Column | str) -> Column:
    """The root that a leaf leads to by its proof; any other leaf leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: Column | str) -> Column:
    """All digests of a proof, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
