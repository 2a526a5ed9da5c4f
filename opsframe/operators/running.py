"""Running totals and running maxima over groups of any size.

A window function reads each of its groups in one task.  Here the rows are sorted by range
instead, so a group that holds a large share of all rows spreads over as many tasks as
its size asks for.  Each task runs over its own part, and what the earlier parts of a group
add up to is passed on as a table with at most one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import checkpoint_root

PART = "__part"


def running(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, name: str,
            combine: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Add ``name``: ``combine`` of ``value`` over a group's rows up to and including each row.

    ``combine`` is ``F.sum`` or ``F.max``; nulls are skipped.  Rows follow each other by ``order``,
    nulls first; for a sum it should leave no ties.  Null is a group like any other.
    """
    checkpoint_root(df.sparkSession)
    groups = list(groups)
    # Stored once, so that a lost task can't deal the rows to other parts than before.
    parts = df.withColumn(name, value).repartitionByRange(*groups, *order) \
        .withColumn(PART, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    # Only the first group of a part can have begun in an earlier one.
    key = F.struct(*groups)
    first = parts.groupBy(PART).agg(F.min(key).alias("g")).select("g").distinct()
    totals = parts.groupBy(PART, key.alias("g")).agg(combine(F.col(name)).alias("__total")) \
        .join(F.broadcast(first), "g", "left_semi")
    before = Window.partitionBy("g").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col(PART).alias("__p"), F.col("g").alias("__g"), combine(F.col("__total")).over(before).alias("__before")) \
        .filter(F.isnotnull("__before"))
    joined = parts.withColumn(name, combine(F.col(name)).over(within)) \
        .join(F.broadcast(carried), (F.col(PART) == F.col("__p")) & key.eqNullSafe(F.col("__g")), "left")
    if combine is F.max:
        both = F.greatest(name, "__before")
    else:
        both = F.coalesce(F.col(name) + F.col("__before"), name, "__before")
    return joined.withColumn(name, both).drop(PART, "__p", "__g", "__before")


def as_known_then(asks: DataFrame, facts: DataFrame, key: str, asked_at: str, known_at: str, fact: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the greatest ``fact`` of the same ``key`` that was known when each row asked.

    Two clocks are at work: ``known_at`` against ``asked_at`` decides which facts count, and the
    fact itself, a struct that begins with the time it happened, which of them wins.  Questions and
    facts are put in one order by time, so the work grows with their number, not with the pairs of
    one key.  Rows of ``asks`` without a key or time, or without a fact, get null.
    """
    row = F.struct(*(asks[c] for c in asks.columns))
    known = facts.select(F.col(key).alias("__key"), F.col(known_at).alias("__at"), F.lit(False).alias("__asks"), fact.alias("__fact")) \
        .filter(F.isnotnull("__key") & F.isnotnull("__at"))
    rows = asks.select(F.col(key).alias("__key"), F.col(asked_at).alias("__at"), F.lit(True).alias("__asks"), row.alias("__row"))
    found = running(known.unionByName(rows, allowMissingColumns=True), ["__key"], ["__at", "__asks"], F.col("__fact"), name, F.max)
    return found.filter("__asks").select(*(F.col("__row")[c].alias(c) for c in asks.columns), name)
