"""Shards of documents along a Hilbert curve through their metadata.

Each metadata column is cut into equally full cells, so a document is a point of a
small grid.  The Hilbert curve visits every point of the grid, always moving to a
neighbour; documents sorted by their place on it and cut into runs of equal length
give shards that are narrow in *every* column at once.  A reader that filters on any of
them skips most files by their minimum and maximum.

The rows are sorted once, by range.  A row's place in the whole order follows from
its place in its partition and the small table of partition lengths, so no task counts
beyond its own rows, and a cell that holds a third of all rows spreads over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.llm.storage import stored

SHARDS = 16
# Cells per column as a power of two.
CELL_BITS = 6
# Texts are placed by this many bytes after the prefix that all of them share.
TEXT_BYTES = 6
PREFIX_CHARS = 64


def hilbert_index(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``cells``, one row per dimension.

    Works from the coarsest bit to the finest: within each half-size cube the curve is
    turned, which swaps or mirrors the finer bits of the coordinates (Skilling, 2004).
    """
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in x:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & finer)
            axis ^= swap
            x[0] ^= np.where(mirrored, finer, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _as_number(docs: DataFrame, name: str, shared_prefix: int) -> Column:
    """A column as a number in the same order; texts by some bytes after what all share."""
    if dict(docs.dtypes)[name] != "string":
        kind = dict(docs.dtypes)[name]
        return (F.unix_date(name) if kind == "date" else F.col(name)).cast("double")
    digits = F.substring(F.hex(F.encode(F.col(name), "UTF-8")), 2 * shared_prefix + 1, 2 * TEXT_BYTES)
    return F.conv(F.rpad(digits, 2 * TEXT_BYTES, "0"), 16, 10).cast("double")


def curve_place(docs: DataFrame, dimensions: Sequence[str], bits: int = CELL_BITS) -> Column:
    """Each row's place on the curve through the columns ``dimensions``.

    Two passes over these columns alone find the prefix that all texts share and
    the borders of the cells, a fixed number per column.  Nulls lie in the first cell.
    """
    texts = [d for d in dimensions if dict(docs.dtypes)[d] == "string"]
    prefix = dict.fromkeys(dimensions, 0)
    if texts:
        ends = docs.agg(*(f(F.left(d, F.lit(PREFIX_CHARS))) for d in texts for f in (F.min, F.max))).first()
        for i, d in enumerate(texts):
            low, high = ((x or "").encode() for x in ends[2 * i:2 * i + 2])
            prefix[d] = len(os.path.commonprefix([low, high]))
    numbers = [_as_number(docs, d, prefix[d]) for d in dimensions]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = docs.agg(*(F.percentile_approx(n, shares) for n in numbers)).first()
    borders = [np.array(b or [], float) for b in found]

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(b, c.to_numpy(float), side="right")) for b, c in zip(borders, columns)]
        return pd.Series(hilbert_index(np.stack(cells), bits))

    return place(*numbers)


def shard_documents(docs: DataFrame, dimensions: Sequence[str], shards: int = SHARDS, id_col: str = "doc_id",
                    bits: int = CELL_BITS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, its place in the shard from 0.

    Shards hold equally many rows, give or take one.  Rows of one cell are ordered by
    ``id_col``, null first; rows with equal ids stay and get a slot each.  Columns named
    ``shard`` and ``slot`` are replaced.  An empty table stays empty.
    """
    copy = F.monotonically_increasing_id()
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_col].alias("id"),
                        curve_place(docs, dimensions, bits).alias("curve"), copy.alias("copy"))
    order = ["curve", "id", "copy"]
    # The number holds the partition in its upper bits and the row's place there in the lower 33.
    ordered = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "row", F.monotonically_increasing_id().alias("number")), "curve-order")
    part = F.shiftright("number", 33)
    lengths = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths = lengths.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                             F.sum("n").over(Window.partitionBy()).alias("total"))
    placed = ordered.join(F.broadcast(lengths), part == F.col("part")).withColumn(
        "place", F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1))
    placed = placed.withColumn("shard", F.expr(f"place * {shards} div total").cast("int"))
    slot = F.expr(f"place - (shard * total + {shards - 1}) div {shards}")
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, dimensions: Sequence[str], shards: int = SHARDS, id_col: str = "doc_id") -> None:
    """Store ``docs`` as one folder per shard, each file a run of the curve.

    The rows come out of the sort in order, so no further shuffle is needed.
    """
    out = shard_documents(docs, dimensions, shards, id_col)
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document under ``root``, by language, source and id.

    Only sizes and checksums of the texts are sorted, not the texts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_documents(docs, ["lang", "source", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
