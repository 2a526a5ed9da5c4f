"""Exact nearest-neighbour search over supplied embeddings.

Queries are split into blocks sized by a memory budget.  Each block is one
distributed pass: the block is broadcast to every task (its size is
known before it is collected), each corpus partition scores its vectors
against the block with NumPy and keeps only its local top-k per query,
and a per-query ranking merges those candidates.  Every pass writes its
ranked rows to the shared work area and the block is released before the
next one, so the driver never holds more than one block, the corpus is
never collected, and a lost executor only recomputes its own pass.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import checkpoint_root, work_path

# Bytes of query vectors (as float64) held by the driver and sent to the
# tasks in one pass.  Blocks are cut by hash with twice the needed count,
# so a block stays within this budget with room for uneven hashing.
QUERY_BLOCK_BYTES = 32 << 20

# Query rows scored against one corpus batch at a time inside a task, which
# bounds the similarity matrix to this many rows times the batch length.
QUERY_CHUNK = 256

RESULT_SCHEMA = "query_id long, rank int, vec_id long, similarity double"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, similarity double"


def _unit_rows(mat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(mat, axis=1)
    ok = norms > 0
    return mat[ok] / norms[ok, None], ok


def _by_dimension(ids: np.ndarray, vecs: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Unit vectors grouped by dimension; zero vectors are dropped."""
    dims = np.fromiter((len(v) for v in vecs), dtype=np.int64, count=len(vecs))
    out = {}
    for d in np.unique(dims):
        sel = np.nonzero(dims == d)[0]
        mat = np.vstack([np.asarray(vecs[i], dtype=np.float64) for i in sel]) if d else np.zeros((len(sel), 0))
        unit, ok = _unit_rows(mat)
        if ok.any():
            out[int(d)] = (ids[sel][ok], unit)
    return out


def _chunk_top_k(q_ids: np.ndarray, sims: np.ndarray, c_ids: np.ndarray, k: int, exclude_self: bool):
    """Top-``k`` per query row of ``sims``, ties to the smaller corpus id."""
    if exclude_self:
        sims = np.where(q_ids[:, None] == c_ids[None, :], -np.inf, sims)
    n = sims.shape[1]
    if n > k:
        kth = np.partition(sims, n - k, axis=1)[:, n - k]
        mask = (sims >= kth[:, None]) & np.isfinite(sims)
    else:
        mask = np.isfinite(sims)
    qi, cj = np.nonzero(mask)
    if qi.size == 0:
        return qi, cj, np.empty(0)
    s = sims[qi, cj]
    order = np.lexsort((c_ids[cj], -s, qi))
    qi, cj, s = qi[order], cj[order], s[order]
    start = np.r_[0, np.nonzero(np.diff(qi))[0] + 1]
    pos = np.arange(qi.size) - np.repeat(start, np.diff(np.r_[start, qi.size]))
    keep = pos < k
    return qi[keep], cj[keep], s[keep]


def _local_top_k(block, k: int, exclude_self: bool):
    """mapInPandas body: each corpus batch's top-``k`` per query of the block."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = block.value
        for pdf in batches:
            if pdf.empty:
                continue
            corpus = _by_dimension(pdf["id"].to_numpy(dtype=np.int64), list(pdf["vec"]))
            for dim, (c_ids, c_mat) in corpus.items():
                if dim not in queries:
                    continue
                q_ids, q_mat = queries[dim]
                for lo in range(0, len(q_ids), QUERY_CHUNK):
                    qc = q_ids[lo:lo + QUERY_CHUNK]
                    qi, cj, s = _chunk_top_k(qc, q_mat[lo:lo + QUERY_CHUNK] @ c_mat.T, c_ids, k,
                                             exclude_self)
                    if qi.size:
                        yield pd.DataFrame({"query_id": qc[qi], "vec_id": c_ids[cj], "similarity": s})
    return run


def cosine_top_k(queries: DataFrame, corpus: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vec_col: str = "embedding", exclude_self: bool = True,
                 block_bytes: int = QUERY_BLOCK_BYTES, out_dir: str | None = None) -> DataFrame:
    """Top-``k`` corpus vectors by cosine similarity for each query.

    Zero-norm, NULL or incomplete vectors are skipped on both sides, and
    corpus vectors are compared only with queries of the same dimension;
    ties go to the smaller id.  Results are stored under ``out_dir`` (by
    default a fresh folder in the shared work area), one folder per query
    block, and read back.  Returns ``query_id, rank, vec_id, similarity``.
    """
    spark = corpus.sparkSession
    usable = F.col("vec").isNotNull() & ~F.exists("vec", lambda x: x.isNull() | F.isnan(x))
    corpus = corpus.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).filter(usable)
    q = queries.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).filter(usable)
    stats = q.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("dim")).first()
    out_dir = out_dir or work_path(spark, "search", "top_k", fresh=True)
    if not stats["n"]:
        return spark.createDataFrame([], RESULT_SCHEMA)
    total = stats["n"] * max(stats["dim"], 1) * 8
    n_blocks = max(1, math.ceil(2 * total / block_bytes))
    blocked = q.withColumn("__b", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
    if n_blocks > 1:
        # Stored once so that every pass reads its block without rescanning.
        checkpoint_root(spark)
        blocked = blocked.checkpoint()
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("vec_id").asc())
    sc = spark.sparkContext
    for b in range(n_blocks):
        rows = blocked.filter(F.col("__b") == b).select("id", "vec").collect()
        if not rows:
            continue
        block = sc.broadcast(_by_dimension(np.asarray([r["id"] for r in rows], dtype=np.int64),
                                           [r["vec"] for r in rows]))
        del rows
        try:
            cand = corpus.mapInPandas(_local_top_k(block, k, exclude_self), _CANDIDATE_SCHEMA)
            cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
                .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "similarity") \
                .write.mode("overwrite").parquet(f"{out_dir}/block={b}")
        finally:
            block.destroy()
    return spark.read.schema(RESULT_SCHEMA + ", block int").parquet(out_dir) \
        .select("query_id", "rank", "vec_id", "similarity")
