"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.tables import per_key, saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has columns ``a`` and ``b`` (long).  Returns ``node`` and
    ``component``, the smallest node reachable; the smallest node of a
    component has no row of its own.  Self-links, repeated links and links
    with a null end are ignored.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the least node it knows.  This takes
    a logarithmic number of rounds even for long chains, and never gathers the
    neighbours of a node in one place.  Its joins shuffle both sides, so the
    driver never holds a table of nodes to broadcast.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = saved(links.where("u > v").distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = per_key(both, "u", F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(links.where("u > v").distinct(), "components")
        least = per_key(links, "u", F.min("v").alias("m"))
        joined = links.join(least.hint("merge"), "u")
        links = joined.select("v", "m").union(joined.select("u", "m")).toDF("u", "v")
        links = saved(links.where("u > v").distinct(), "components")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
