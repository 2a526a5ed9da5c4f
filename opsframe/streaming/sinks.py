"""Stream sources and restart-safe sinks on plain Parquet folders.

- ``stream_table`` reads a stored table as a file stream.
- ``KeyedStateLog`` keeps the output of an update-mode aggregation: each
  micro-batch writes its changed rows into its own folder, rewritten in
  full when a batch is replayed after a failure, and the current state is
  the newest row per key.  Replays therefore never double count.
- ``VersionedTable`` upserts batches into a table bucketed by key, writing new copies
  of only the buckets that a batch touches.
"""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators.dedup import latest_version
from opsframe.session import work_path
from opsframe.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 ) -> DataFrame:
    """A stored table as a streaming source (new files become new micro-batches)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # a table stored as a single file: watch its folder for that name
        folder, base = os.path.split(local)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def stream_location(spark: SparkSession, job: str, root: str) -> str:
    """Stable output-and-checkpoint folder of a streaming job over one input."""
    return work_path(spark, "streams", job, source=root)


def run_until_caught_up(writer, checkpoint: str) -> int | None:
    """Process everything available now, then stop; resumes from ``checkpoint``.

    Returns the id of the last micro-batch run, or None when there was none.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    progress = q.lastProgress
    return progress.get("batchId") if progress else None


class KeyedStateLog:
    """Current state per key kept as an append-only log of micro-batch updates.

    Each micro-batch writes its changed rows to ``batch_id=<n>`` under
    ``path``; the current state is the newest row per key.  ``compact``
    stores that state as a snapshot beside the log (``<path>_snapshots``),
    after which reads take the newest snapshot plus only the later batch
    folders, so reading does not slow down as the log grows.  Nothing is
    deleted: older folders stay for audit or replay.
    """

    # Micro-batches after the last snapshot that trigger a new one.
    COMPACT_AFTER_BATCHES = 20

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _snapshot(self, spark: SparkSession) -> tuple[DataFrame | None, int]:
        """The newest snapshot (rows keep their ``batch_id``) and the batch it covers."""
        try:
            snaps = spark.read.parquet(self.snapshots)
        except AnalysisException:
            return None, -1
        upto = snaps.agg(F.max("upto")).first()[0]
        return snaps.filter(F.col("upto") == upto).drop("upto"), upto

    def _rows(self, spark: SparkSession) -> DataFrame:
        snap, upto = self._snapshot(spark)
        log = spark.read.parquet(self.path)
        if snap is None:
            return log
        return log.filter(F.col("batch_id") > upto).unionByName(snap.select(*log.columns))

    def _latest(self, rows: DataFrame, keep_batch: bool) -> DataFrame:
        others = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        value = others + (["batch_id"] if keep_batch else [])
        return rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value), F.col("batch_id")).alias("__s")
        ).select(*self.keys, *[F.col("__s")[c].alias(c) for c in value])

    def current(self, spark: SparkSession, only: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """Newest row per key; ``only`` limits it to keys that occur in these rows.

        ``before`` gives the state that the micro-batch of this id found, also when it is replayed.
        """
        rows = self._rows(spark)
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return self._latest(rows, keep_batch=False)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one micro-batch, read back without computing them again."""
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def greatest(self, spark: SparkSession, column: str):
        """Greatest value of ``column`` in any stored row."""
        return self._rows(spark).agg(F.max(column)).first()[0]

    def compact(self, spark: SparkSession) -> int:
        """Store the current state as a snapshot; returns the last batch it covers."""
        state = self._latest(self._rows(spark), keep_batch=True).checkpoint()
        upto = state.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            state.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto

    def compact_if_behind(self, spark: SparkSession, last_batch: int | None,
                          after: int | None = None) -> None:
        """Compact when ``after`` or more batches ran since the newest snapshot."""
        after = self.COMPACT_AFTER_BATCHES if after is None else after
        if last_batch is None or last_batch + 1 < after:
            return
        _, upto = self._snapshot(spark)
        if last_batch - upto >= after:
            self.compact(spark)


class VersionedTable:
    """A table of current rows per key that a crash at any moment leaves whole.

    Rows are dealt to hash buckets of ``key``.  A micro-batch merges only the buckets it touches and
    writes them to a folder of its own; a small map, written last, says which folder holds the
    newest copy of each bucket.  Nothing is ever replaced in place: until the new map is there,
    readers and a replay of the batch see the table as it was before.  Old folders stay.
    """

    def __init__(self, path: str, key: str, version: str, buckets: int = 64):
        self.path, self.key, self.version, self.buckets = path.rstrip("/"), key, version, buckets

    def _maps(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/maps")
        except AnalysisException as e:
            # Only a missing table is a new one; any other failure must not lose its rows.
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _is_complete(self, spark: SparkSession, batch_id: int) -> bool:
        maps = self._maps(spark)
        return maps is not None and not maps.filter(F.col("upto") == batch_id).isEmpty()

    def _newest(self, spark: SparkSession) -> dict[int, int]:
        """The batch whose folder holds each bucket, as of the last map."""
        maps = self._maps(spark)
        last = maps.agg(F.max("upto")).first()[0] if maps is not None else None
        return {r.bucket: r.batch for r in maps.filter(F.col("upto") == last).collect()} if last is not None else {}

    def _read(self, spark: SparkSession, newest: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/rows/batch={batch}/bucket={bucket}" for bucket, batch in sorted(newest.items())]
        return spark.read.parquet(*folders)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert ``batch``; per key the greatest version wins, and equal versions are copies."""
        spark = batch.sparkSession
        if self._is_complete(spark, batch_id):
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = latest_version(batch, self.key, self.version).checkpoint()
        touched = [r[0] for r in new.select(bucket).distinct().collect()]
        if not touched:
            return
        newest = self._newest(spark)
        if old := {b: newest[b] for b in touched if b in newest}:
            new = latest_version(self._read(spark, old).select(*new.columns).unionByName(new), self.key, self.version)
        new.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch={batch_id}")
        newest |= dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(newest.items()), "bucket int, batch long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/maps/upto={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame | None:
        """All current rows, or None before the first one."""
        newest = self._newest(spark)
        return self._read(spark, newest) if newest else None
