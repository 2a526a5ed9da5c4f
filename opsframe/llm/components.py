"""Connected components of links between documents or vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.storage import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` items by the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``links``.

    ``links`` has the columns ``a`` and ``b``.  Each round takes over the smallest label
    among a node's neighbours, then the label of that label, which doubles the reach.
    Every round's labels are stored, so joins read plain tables whose large keys
    Spark can split, and a lost executor costs one round at most.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("id"), F.least("a", "m").alias("label")), "labels")
    total = None
    while True:
        # Labels only ever fall, so an unchanged sum means unchanged labels.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.select("id", F.col("label").alias("component_id"))
        total = now
        near = both.join(labels, both["b"] == labels["id"]).select(F.col("a").alias("id"), "label")
        # The label's own label may fall as well: hook it to what its followers have found.
        found = near.join(labels.select("id", F.col("label").alias("old")), "id").filter("label < old")
        hooks = found.select("id", "label").unionByName(found.select(F.col("old").alias("id"), "label"))
        lower = stored(labels.unionByName(hooks).groupBy("id").agg(F.min("label").alias("label")), "labels")
        above = lower.select(F.col("id").alias("up"), F.col("label").alias("higher"))
        labels = stored(lower.join(above, F.col("label") == F.col("up")).select("id", F.col("higher").alias("label")), "labels")
