"""Mix sources to target weights by entropy balancing, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distrilake.llm.common import WORD, stored

#: Rates are kept in millionths, so that sums of them are exact in any order.
UNIT = 1_000_000
#: Documents of one source and size band are dealt into so many running sums.
SALTS = 64


def source_targets(sizes: DataFrame, weights: list[int], max_repeat: int) -> DataFrame:
    """Target of each source (key, source, total): its weight's share of all words.

    Sources take the ``weights`` in turn by code point order, null last.  No
    target exceeds ``max_repeat`` times the source's own words; what lies
    above goes to the others by weight.  That leaves all others at one common
    level of words per weight, found by filling sources in the order in which
    they reach their limit.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    before = everything.orderBy("ratio", "key").rowsBetween(Window.unboundedPreceding, -1)
    rest = everything.orderBy("ratio", "key").rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    filled = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("total") * max_repeat)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("total").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "key", "level"))).over(everything)["level"])
    )
    return filled.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")))


def _tilt() -> Column:
    """How strongly a document answers to its source's multiplier, from 0 to 1."""
    return F.col("size") / (F.col("size") + F.col("mean"))


def _rate(max_repeat: int) -> Column:
    return F.least(F.lit(float(max_repeat)), F.exp(F.col("multiplier") * _tilt()))


def balance(histogram: DataFrame, targets: DataFrame, max_repeat: int, tolerance: float = 1e-7, max_steps: int = 60) -> DataFrame:
    """Multiplier per source for which the tilted words meet its target.

    Of all rates that give each source its target words, entropy balancing
    takes those that stay closest to one copy of each document.  They are
    ``exp(multiplier * tilt)``, cut at ``max_repeat``, and the multipliers
    solve a convex dual problem whose gradient is words minus target.  Every
    Newton step sums gradient and curvature over the size histogram of all
    documents; a step out of the bracket known to hold the solution is
    replaced by the bracket's middle.
    """
    state = targets.filter("total > 0").select(
        "key", "target", (F.col("total") / F.col("docs")).alias("mean"),
        F.when(F.col("target") < F.col("limit") * (1 - tolerance), F.log(F.col("target") / F.col("total"))).otherwise(1e9).alias("multiplier"),
        F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
        (F.col("target") >= F.col("limit") * (1 - tolerance)).alias("met"),
    )
    state = stored(state, "multipliers")
    for _ in range(max_steps):
        if state.filter("not met").isEmpty():
            break
        words = F.col("size") * F.col("docs") * _rate(max_repeat)
        slope = F.when(F.exp(F.col("multiplier") * _tilt()) < max_repeat, words * _tilt()).otherwise(0.0)
        step = (
            histogram.join(state.filter("not met").select("key", "mean", "multiplier"), "key")
            .groupBy("key").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        over = F.col("words") > F.col("target")
        moved = (
            state.join(step, "key", "left")
            .withColumn("low", F.when(~over, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(over, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("newton", F.col("multiplier") - F.try_divide(F.col("words") - F.col("target"), F.col("slope")))
            .withColumn("done", F.col("met") | (F.abs(F.col("words") - F.col("target")) <= tolerance * F.col("target")))
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        following = F.when(F.col("done"), F.col("multiplier")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(
            moved.select("key", "target", "mean", following.alias("multiplier"), "low", "high", F.col("done").alias("met")), "multipliers"
        )
    return state.select("key", "mean", "multiplier")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many copies of each document bring the sources to their target weights.

    Returns per row ``doc_id``, ``size`` (words; null text: 0),
    ``source_size``, ``target`` (words of the source in the mix) and
    ``copies`` (0 to ``max_repeat``).  See ``source_targets`` for the targets
    and ``balance`` for the rates.

    Rates become whole copies by a running sum over the documents of a source
    from the longest to the shortest: a document gets a copy for each whole number that the
    sum passes.  Documents of like size are thus taken evenly and the words
    stay within a few documents of the target.  A document without words has
    rate 1.  Null sources form one source; repeated rows are documents of
    their own.  The result is the same in every run.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.to_json(F.struct(F.col(source_col).cast("string").alias("source"))).alias("key"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(rows, "sizes")
    histogram = stored(rows.groupBy("key", "source", "size").agg(F.count("*").alias("docs")), "histogram")
    sizes = histogram.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("docs")).alias("total"), F.sum("docs").alias("docs"))
    targets = stored(source_targets(sizes, list(weights), max_repeat), "targets")
    multipliers = balance(histogram.select("key", "size", "docs"), targets, max_repeat)
    settled = stored(
        targets.join(multipliers, "key", "left").select("key", "total", "target", "mean", F.round("multiplier", 9).alias("multiplier")), "settled"
    )
    rate = F.when(F.col("size") > 0, F.round(_rate(max_repeat) * UNIT)).otherwise(UNIT).cast("long")
    cell = ["key", "band", "salt"]
    rated = rows.join(settled, "key").select(
        "doc_id", "key", "size", "total", "target", rate.alias("rate"),
        F.floor(8 * F.log2(F.col("size") + 1)).alias("band"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    order = Window.partitionBy("key").orderBy(F.desc("band"), "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rated.groupBy(*cell).agg(F.sum("rate").alias("sum"))
        .select(*cell, (F.coalesce(F.sum("sum").over(order), F.lit(0)) + UNIT // 2).alias("start"))
    )
    running = Window.partitionBy(*cell).orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("start") + F.col("within")
    whole = lambda c: F.floor(c / UNIT)
    return (
        rated.withColumn("within", F.sum("rate").over(running))
        .join(starts, cell)
        .select(
            "doc_id", "size", F.col("total").alias("source_size"), "target",
            (whole(upto) - whole(upto - F.col("rate"))).cast("int").alias("copies"),
        )
    )
