"""Versions, copies and re-sends.

- ``latest_version``: the newest row per key from a change feed.
- ``distinct_by_key``: one row per key where rows sharing the key are copies.
- ``collapse_resends``: fold rows identical in some columns that arrive
  within a time window of the first of them.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.operators.running import as_known_then, running
from opsframe.session import checkpoint_root


def latest_version(df: DataFrame, key: Sequence[str] | str, version: Sequence[str] | str) -> DataFrame:
    """Row with the greatest ``version`` per ``key``.

    One aggregate: ``max_by`` over the whole row, keyed by ``key``; rows
    equal in key and version must be copies for the result to be unique.
    """
    key = [key] if isinstance(key, str) else list(key)
    version = [version] if isinstance(version, str) else list(version)
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*version)).alias("__row"))
    return picked.select(*key, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def distinct_by_key(df: DataFrame, key: Sequence[str] | str,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key when rows sharing a key are full copies.

    With ``keep``, only the key and those columns are returned and the rows
    are deduplicated on all of them.  Since copies agree on every column,
    this gives one row per key as well, but plans as a hash aggregate with
    no aggregate buffers (map-side combine, no sort), where keeping the
    other columns of one row per key needs a sort-based ``first``.
    """
    key = [key] if isinstance(key, str) else list(key)
    if keep is not None:
        return df.select(*dict.fromkeys(key + list(keep))).distinct()
    return df.dropDuplicates(key)


def collapse_resends(df: DataFrame, same: Sequence[str], ts_col: str, id_col: str,
                     window_seconds: int) -> DataFrame:
    """Keep the first of rows equal in ``same`` sent within a window of it.

    Rows equal in ``same`` (NULL equal to NULL) are ordered by ``ts_col``
    then ``id_col``, a unique integer.  A row at most ``window_seconds`` after its group's
    first row is folded into it; the first row past that starts a new
    group.  Adds ``duplicates`` = rows folded into each kept row.

    One aggregate settles all rows whose copies fit in one window.  What is re-sent for longer
    goes through ``_window_starts``, which spreads a group of any size over tasks.
    """
    limit = window_seconds * 1_000_000
    others = [c for c in df.columns if c not in same]
    order = F.struct(ts_col, id_col)
    t = F.unix_micros(ts_col)
    groups = df.groupBy(F.struct(*same).alias("__same")).agg(
        F.min_by(F.struct(*others), order).alias("__first"),
        F.count(F.lit(1)).alias("__size"), (F.max(t) - F.min(t)).alias("__span"))
    checkpoint_root(df.sparkSession)
    groups = groups.checkpoint()
    once = groups.filter(F.coalesce("__span", F.lit(0)) <= limit).select(
        *(F.col("__same" if c in same else "__first")[c].alias(c) for c in df.columns),
        (F.col("__size") - 1).cast("int").alias("duplicates"))
    long = groups.filter(F.col("__span") > limit).select("__same", F.col("__first")[id_col].alias("run"), "__size")
    if long.isEmpty():
        return once
    rows = df.select(F.struct(*same).alias("__same"), t.alias("t"), F.col(id_col).alias("id")).join(long, "__same") \
        .select("run", "t", "id", "__size")
    starts = _window_starts(rows, limit).withColumnRenamed("id", "__id")
    return once.unionByName(df.join(starts, F.col(id_col) == F.col("__id")).drop("__id"))


def _window_starts(rows: DataFrame, limit: int) -> DataFrame:
    """``id`` and ``duplicates`` of the rows that open a window in each ``run``.

    Every row points to the first one more than ``limit`` after it.  The rows to keep are those on
    the path from the run's first row; steps of doubling length find them all in a number of
    rounds that grows with the logarithm of the path.
    """
    placed = running(rows, ["run"], ["t", "id"], F.lit(1), "at") \
        .withColumn("known", -F.col("t")).withColumn("past", -F.col("t") - limit - 1)
    later = F.struct(-F.col("t"), -F.col("id"), F.col("at"))
    found = as_known_then(placed, placed, "run", "past", "known", later, "next")
    found = found.select("run", "id", "at", "__size", (-F.col("next")["col2"]).alias("to"), F.col("next")["at"].alias("end")).checkpoint()

    # Only a run's first row and rows that others point to can open a window.
    first = found.filter("id = run").select("id")
    targets = found.filter("to is not null").select(F.col("to").alias("id")).distinct()
    steps = found.join(targets.unionByName(first).distinct(), "id", "left_semi").filter("to is not null").select("id", "to").checkpoint()
    kept = first
    while not steps.isEmpty():
        kept = kept.unionByName(kept.join(steps, "id").select(F.col("to").alias("id"))).checkpoint()
        ahead = steps.select(F.col("id").alias("to"), F.col("to").alias("beyond"))
        steps = steps.join(ahead, "to").select("id", F.col("beyond").alias("to")).checkpoint()
    end = F.coalesce("end", F.col("__size") + 1)
    return found.join(kept, "id", "left_semi").select("id", (end - F.col("at") - 1).cast("int").alias("duplicates"))
