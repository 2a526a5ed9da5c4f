"""Session settings and the shared work area for stored outputs.

Jobs that store tables, checkpoints or stream state put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor and a restarted driver see the same files.  A machine-local
temporary folder is used only for a local session that has none set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session, adaptive execution with skew
# handling, Arrow for the few pandas steps, and RocksDB for streaming state
# (one row per parcel or SKU code does not fit in executor heap at scale;
# RocksDB keeps it on local disk and checkpoints only the changes).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "opsframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh local
    folder is created and registered; on a cluster an unset folder is an
    error, since executors could not share a local path.
    """
    sc = spark.sparkContext
    # The configured folder itself: getCheckpointDir() adds a part that is new in each session,
    # so a restarted job would not find its stream progress and tables.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="opsframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False, source: str | None = None) -> str:
    """A path under the shared work area, the same in every session.

    ``source``, the folder a job reads, keeps results for several inputs apart;
    ``fresh`` adds a unique suffix.
    """
    if source is not None:
        parts = (*parts, hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    root = checkpoint_root(spark)
    name = "/".join(parts)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/work/{name}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
