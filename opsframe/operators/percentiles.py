"""Exact percentiles of groups of any size.

No group is sorted or gathered.  A percentile is narrowed digit by digit: a histogram of the leading
digits shows which of them holds it, and the next one looks only at the values that begin
with these.  Each histogram has a bounded number of bins per group and is counted before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.operators.joins import bounded_broadcast
from opsframe.session import checkpoint_root

DIGIT_BITS = 12


def exact_percentile(df: DataFrame, groups: Sequence[str], value: Column, percent: int, name: str, bits: int = 48) -> DataFrame:
    """``groups`` with ``name``: the smallest value that at least ``percent`` percent of a group's don't exceed.

    Values are whole numbers from 0 to below ``2**bits``; nulls are left out, and so are rows with a null
    in ``groups``.  ``df`` is read several times and should be stored.
    """
    checkpoint_root(df.sparkSession)
    groups = list(groups)
    rows = df.select(*groups, value.cast("bigint").alias("__v")).dropna()
    found = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")).select(
        *groups, F.expr(f"(__n * {percent} + 99) div 100").alias("__rank"), F.lit(0).cast("bigint").alias("__head")).checkpoint()
    for shift in range(-(-bits // DIGIT_BITS) * DIGIT_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        inside = rows.join(bounded_broadcast(found), groups).filter(F.shiftright("__v", shift + DIGIT_BITS) == F.col("__head"))
        bins = inside.groupBy(*groups, "__rank", F.shiftright("__v", shift).alias("__next")).agg(F.count(F.lit(1)).alias("__n"))
        upto = F.sum("__n").over(Window.partitionBy(*groups).orderBy("__next"))
        found = bins.withColumn("__upto", upto).filter("__upto >= __rank and __upto - __n < __rank").select(
            *groups, (F.col("__rank") - F.col("__upto") + F.col("__n")).alias("__rank"), F.col("__next").alias("__head")).checkpoint()
    return found.select(*groups, F.col("__head").alias(name))
