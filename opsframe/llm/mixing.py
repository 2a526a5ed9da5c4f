"""Mixing document sources to target shares by Pareto order sampling.

Each source gets a target in words by its weight, at most ``MAX_COPIES`` times
what it holds.  A document's expected number of copies is proportional to a preference, up to
``MAX_COPIES``, with the factor at which the source's words add up to the target: what some
documents can't take goes to the others.  The whole part of it is certain.
For the rest, documents are ranked by random odds over inclusion odds

    (u / (1 - u)) / (p / (1 - p)),    u uniform, p the fractional part,

and taken in that order until the source's target is reached (Rosén's Pareto
sampling, with words instead of documents as the fixed size).

The random number is a hash of the document, so reruns agree.  The cut of a source
is found digit by digit from histograms of the ranks, a fixed number of rows per
source whatever its size; no source is sorted or gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.llm.storage import stored

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
DIGIT_BITS, DIGITS = 10, 4
RANK_BITS = DIGIT_BITS * DIGITS
# Preferences are rounded to so many steps per doubling, which leaves few different ones in a source.
STEPS = 16
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line ends; 0 for null."""
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.size(F.split(bare, SPACE))).otherwise(0).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give sources the ``weights`` in turn, by code point, null last."""
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (n % len(weights) + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Share out the sum of ``source_size`` by ``weight``, as ``target``.

    A target stops at ``MAX_COPIES`` times the source's size, and the excess goes to
    the others by weight.  Works on one row per source.
    """
    cap = F.lit(float(MAX_COPIES)) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # With the sources in order of how soon they are full, the words per weight are
    # highest where the full ones end.
    level = (F.sum("source_size").over(Window.partitionBy()) - capped) / rest
    return (
        sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
        .withColumn("target", F.least(cap, F.col("weight") * F.col("level"))).drop("level")
    )


def preference_factors(levels: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``factor`` to ``plan``: copies per unit of preference that meet each source's target.

    ``levels`` has the words (``n``) of each ``source`` and ``preference``.  The most preferred are full
    first; as with the targets, the factor is highest where the full ones end.
    """
    order = Window.partitionBy("source").orderBy(F.desc("preference"))
    full = MAX_COPIES * F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("n") * F.col("preference")).over(order.rowsBetween(0, Window.unboundedFollowing))
    steps = levels.filter("n > 0").withColumn("full", full).withColumn("rest", rest)
    joined = plan.join(steps.withColumnRenamed("source", "of"), F.col("plan_source").eqNullSafe(F.col("of")), "left")
    return joined.groupBy(*plan.columns).agg(F.coalesce(F.max((F.col("target") - F.col("full")) / F.col("rest")), F.lit(0.0)).alias("factor"))


def _expected(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add what the draw needs to ``docs``: whole copies and the rank for one more."""
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["plan_source"]), "left")
    # A hair more, so that a document that is full to the last digit counts as full.
    copies = F.least(F.col("factor") * F.col("preference") * (1 + 1e-12), F.lit(float(MAX_COPIES)))
    part = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("expected") - F.col("whole")))
    odds = F.col("u") / (1 - F.col("u")) / (part / (1 - part))
    return (
        joined.withColumn("expected", copies).withColumn("whole", F.floor("expected"))
        .withColumn("rank", F.when(F.col("whole") < MAX_COPIES, F.floor(odds / (1 + odds) * (1 << RANK_BITS))))
    )


def draw(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", seed: int = 1, preference: Column | None = None) -> DataFrame:
    """How often a mix takes each document: one row per row of ``docs``.

    Returns ``docs`` as the column ``row`` (a struct, so no name can clash) with ``size``
    in words, ``source_size``, ``target`` and ``copies``.  ``preference`` is a positive
    column of ``size`` that favours some documents within their source; by default all
    are equal.  A source's taken words miss its target by less than one document,
    usually by a few words.
    Null texts and texts without words have size 0; null sources form one source.
    Rows equal in id, source and size share their random number.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = rows.withColumn("size", word_count(F.col("row")[text_col])).withColumn("source", F.col("row")[source_col])
    noise = F.xxhash64(F.lit(seed), F.col("row")[id_col], "source", "size")
    rows = rows.withColumn("u", (F.pmod(noise, F.lit(1 << 48)) + 0.5) / float(1 << 48))
    wish = (preference if preference is not None else F.lit(1)).cast("double")
    rows = rows.withColumn("preference", F.pow(F.lit(2.0), F.round(F.log2(wish) * STEPS) / STEPS))

    light = stored(rows.select("source", "size", "u", "preference"), "mix-sizes")
    levels = stored(light.groupBy("source", "preference").agg(F.sum("size").alias("n")), "mix-levels")
    totals = levels.groupBy("source").agg(F.sum("n").alias("source_size"))
    plan = source_targets(cycled_weights(totals, weights)).select(F.col("source").alias("plan_source"), "source_size", "target")
    plan = preference_factors(levels, plan)
    plan = stored(plan, "mix-plan")
    ranked = stored(_expected(light, plan).select("source", "size", "whole", "rank", "target"), "mix-ranks")

    whole = ranked.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("w"), F.first("target").alias("t"))
    cut = stored(whole.select(F.col("source").alias("cut_source"), F.lit(0).cast("bigint").alias("cut"),
                              (F.col("t") - F.col("w")).alias("missing")), "mix-cut")
    for digit in range(1, DIGITS + 1):
        cut = stored(_next_digit(ranked, cut, RANK_BITS - digit * DIGIT_BITS), "mix-cut")
    # The next document may be far longer than what is still missing.  Of those left,
    # the one whose size comes nearest to it is added, if that helps.
    left = ranked.join(cut, ranked["source"].eqNullSafe(cut["cut_source"])).filter(F.col("rank") >= F.col("cut"))
    gap = F.abs(F.col("missing") - F.col("size"))
    last = left.filter(gap < F.col("missing")).groupBy(F.col("source").alias("last_source")).agg(
        F.min_by("rank", gap + F.col("rank") / float(2 << RANK_BITS)).alias("last"))
    cut = cut.join(last, F.col("cut_source").eqNullSafe(F.col("last_source")), "left")
    plan = plan.join(cut, F.col("plan_source").eqNullSafe(F.col("cut_source"))).drop("cut_source", "last_source", "missing")

    taken = F.col("whole") + F.when((F.col("rank") < F.col("cut")) | (F.col("rank") == F.col("last")), 1).otherwise(0)
    return _expected(rows, stored(plan, "mix-plan")).select(
        "row", "size", "source_size", "target", taken.cast("int").alias("copies"))


def _next_digit(ranked: DataFrame, cut: DataFrame, shift: int) -> DataFrame:
    """Narrow each source's cut by one digit of the rank.

    ``cut`` holds the digits found so far and the words still ``missing`` below it.
    """
    within = ranked.join(cut, ranked["source"].eqNullSafe(cut["cut_source"])).filter(
        F.shiftright("rank", shift + DIGIT_BITS) == F.shiftright("cut", shift + DIGIT_BITS))
    sums = within.groupBy("cut_source", "cut", "missing", F.shiftright("rank", shift).alias("digits")).agg(F.sum("size").alias("n"))
    upto = Window.partitionBy("cut_source").orderBy("digits")
    last = F.row_number().over(Window.partitionBy("cut_source").orderBy(F.desc("digits"))) == 1
    found = (
        sums.withColumn("before", F.sum("n").over(upto) - F.col("n")).withColumn("last", last)
        .filter((F.col("before") <= F.col("missing")) & ((F.col("before") + F.col("n") > F.col("missing")) | F.col("last")))
        .select(F.col("cut_source").alias("s"), F.shiftleft("digits", shift).alias("next"), "before")
    )
    return cut.join(found, F.col("cut_source").eqNullSafe(F.col("s")), "left").select(
        "cut_source", F.coalesce("next", "cut").alias("cut"), (F.col("missing") - F.coalesce("before", F.lit(0))).alias("missing"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, **columns) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``draw`` takes it."""
    drawn = draw(docs, weights, **columns).filter("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document under ``root`` the mix takes.

    Within a source, longer documents are repeated a little more readily.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return draw(docs, preference=F.log2(F.col("size") + 16)).select(
        F.col("row.doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
