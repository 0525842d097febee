"""Mix documents of several sources to given word counts.

Entropy balancing: every document starts at a rate of one copy, and rates move
as little as they can (in relative entropy) so that each source's words meet
its target.  The solution tilts a document's rate exponentially with its size,
up to a cap; one multiplier for each source is found by Newton's method on the
convex dual, each iteration one aggregation over the sizes in the corpus, until
every source's words are within a millionth of its target.  The
rates are then rounded to whole copies so that the rounding errors of a source
cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 4096
MISSED = 1e-6


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Share out words over sources by weight, none above ``most`` times its size.

    ``sizes`` has one row for each ``source`` with its ``source_size``.  Sources
    in code point order, null last, take the weights in turn.  What a capped
    source cannot use goes to the others by weight.  Adds ``target``.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(1))
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    capped = F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", (budget - F.coalesce(capped, F.lit(0.0))) / weight_left)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("cap") / F.col("weight"))
    level = F.min_by("level", fits).over(everything)
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    rounds: int = 14,
) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` (0 to ``most``) and ``taken``
    (copies times size).  Empty and null texts have size 0 and are taken 0
    times; a null source is a source of its own.  Ties are broken by a hash of
    the doc_id, so reruns agree; ``rounds`` is how many iterations run between
    two looks at what sources still miss.  Of rows that also share their doc_id, size and
    source, it is open which one gets an odd copy.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixture")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = weighted_targets(sizes, weights, share, most)
    classes = saved(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mixture")
    tilts = saved(solve_tilts(classes, targets, most, rounds), "mixture")

    copies = rounded_copies(sized.where("size > 0"), classes, tilts, most)
    none = sized.where("size = 0").withColumn("copies", F.lit(0).cast("long"))
    every = copies.unionByName(none).alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
    return every.select(
        "d.doc_id", "d.source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("x")))


def solve_tilts(classes: DataFrame, targets: DataFrame, most: int, rounds: int) -> DataFrame:
    """``tilt`` and ``scale`` of each source: a document's rate is exp(tilt * size / scale), capped.

    ``classes`` counts documents by source and size.  Newton steps that leave
    the interval known to hold the solution are replaced by halving it.  After
    every ``rounds`` steps the state is written, until each source misses its
    target by at most ``MISSED`` of it, or its interval is too narrow to matter.
    """
    ranges = classes.groupBy("source").agg(
        F.min("size").alias("least"), (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("scale")
    )
    ratio = F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-9)))
    far = ratio * F.col("scale") / F.col("least")
    state = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    state = state.select("r.source", "scale", "target", F.least(far, F.lit(0.0)).alias("low"), F.greatest(far, F.lit(0.0)).alias("high"))
    state = state.withColumn("tilt", F.when(F.col("low") < 0, F.col("low") / 8).otherwise(F.col("high") / 8))
    keys = ["source", "scale", "target", "low", "high", "tilt"]
    met = F.abs("over") <= MISSED * F.col("target")
    narrow = F.col("high") - F.col("low") <= 1e-12 * F.greatest(F.lit(1.0), F.abs("tilt"))
    while True:
        for _ in range(rounds):
            joined = classes.alias("c").join(F.broadcast(state).alias("s"), F.expr("c.source <=> s.source"))
            joined = joined.select(*(f"s.{k}" for k in keys), "size", "n", (F.col("size") / F.col("scale")).alias("x"))
            words = F.col("n") * F.col("size")
            free = F.when(_rate(most) < most, words * F.col("x") * _rate(most)).otherwise(0.0)
            sums = joined.groupBy(*keys).agg((F.sum(words * _rate(most)) - F.col("target")).alias("over"), F.sum(free).alias("slope"))
            sums = sums.withColumn("low", F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")))
            sums = sums.withColumn("high", F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
            step = F.col("tilt") - F.col("over") / F.nullif("slope", F.lit(0.0))
            inside = (step > F.col("low")) & (step < F.col("high"))
            tilt = F.when(met, F.col("tilt")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
            state = sums.withColumn("settled", met | narrow).withColumn("tilt", tilt).select(*keys, "settled")
        state = saved(state, "mixture")
        if state.where("NOT settled").isEmpty():
            break
    return state.select("source", "scale", F.round("tilt", 9).alias("tilt"))


def rounded_copies(sized: DataFrame, classes: DataFrame, tilts: DataFrame, most: int) -> DataFrame:
    """Whole copies of each document.

    Documents of one source and size share a rate.  Running totals over sizes,
    largest first, give each size a whole number of copies; these are dealt out
    evenly over its documents in hash order.  A hot size is ranked in slots, so
    no task sorts all of it.
    """
    rated = classes.alias("c").join(F.broadcast(tilts).alias("t"), F.expr("c.source <=> t.source"))
    rated = rated.select("c.source", "size", "n", (F.col("size") / F.col("scale")).alias("x"), "tilt")
    wanted = F.sum(F.round(F.col("n") * _rate(most), 6)).over(Window.partitionBy("source").orderBy(F.desc("size")))
    rated = rated.withColumn("total", F.floor(wanted + 0.5))
    before = F.lag("total", 1, 0).over(Window.partitionBy("source").orderBy(F.desc("size")))
    shares = rated.select("source", "size", "n", (F.col("total") - before).alias("share"))

    order = F.xxhash64("doc_id")
    placed = sized.withColumn("slot", F.pmod(order, F.lit(SLOTS)))
    slots = placed.groupBy("source", "size", "slot").agg(F.count("*").alias("here"))
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("skip", F.coalesce(F.sum("here").over(earlier), F.lit(0)))
    same = "a.source <=> b.source AND a.size = b.size"
    slots = slots.alias("a").join(shares.alias("b"), F.expr(same)).select("a.source", "a.size", "slot", "skip", "n", "share")
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(order, "doc_id"))
    placed = placed.withColumn("rank", rank).alias("a").join(slots.alias("b"), F.expr(same + " AND a.slot = b.slot"))
    copies = F.expr("(skip + rank) * share div n - (skip + rank - 1) * share div n")
    return placed.select("a.doc_id", "a.source", "a.size", copies.alias("copies"))
