"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  All vectors are turned to
their principal axes and sorted by the cells of a grid of that width on the leading
ones.  The sequence is cut into blocks, and a pair of blocks is joined unless the
boxes around them lie further apart than the limit.  A join goes on halving both
intervals, skipping distant halves, down to small squares, where one matrix product
gives all cosines.  Only counts and a spanning set of links leave a task.

Blocks travel to their partners by sections of the sequence: a task joins all blocks of two sections,
so a block is sent once for each section that holds a partner of it, however many blocks that has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.llm.components import components, local_roots
from opsframe.llm.storage import stored

MIN_COSINE = 0.9
BLOCK = 2048   # vectors in a block
LEAF = 512     # vectors on a side of a matrix product
GRID_AXES = 6
SECTIONS = 6                # at least, so that their pairs keep many tasks busy
SECTION_NUMBERS = 1 << 23   # at most this many components are in a section: 64 MB
OPEN_LINKS = 1 << 20        # a task reduces its links to a spanning set whenever it holds so many


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an array column of equal length as double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small numbers."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Principal axes (columns, strongest first) of all unit vectors in ``vector``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(_matrix(batch.column(0)))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    table = sums.toArrow().sort_by("cell")
    return np.linalg.eigh(table["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def join_intervals(a: np.ndarray, b: np.ndarray, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine reaches the limit.

    Rows are unit vectors in grid order; with ``same``, ``b`` is ``a`` and each pair is given once.
    """
    reach = 2 - 2 * min_cosine + 1e-9
    # Single precision is faster and tells where no pair comes close.
    rough_a, rough_b, rough = a.astype(np.float32), b.astype(np.float32), min_cosine - 1e-6 * max(10, a.shape[1])
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def join(i: int, j: int, k: int, m: int) -> None:
        if same and m <= i:
            return
        x, y = a[i:j], b[k:m]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > reach:
            return
        if max(j - i, m - k) <= LEAF:
            if (rough_a[i:j] @ rough_b[k:m].T).max() < rough:
                return
            p, q = np.nonzero(x @ y.T >= min_cosine)
            p, q = p + i, q + k
            keep = p < q if same else slice(None)
            found.append((p[keep], q[keep]))
        elif j - i >= m - k:
            half = (i + j) // 2
            join(i, half, k, m)
            join(half, j, k, m)
        else:
            half = (k + m) // 2
            join(i, j, k, half)
            join(i, j, half, m)

    join(0, len(a), 0, len(b))
    return tuple(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _blocks(distinct: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Blocks of vectors in grid order: ``block``, ``ids``, ``copies``, ``data`` (as given), ``low``, ``high``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(unit(_matrix(batch.column(2))) @ axes[:, :GRID_AXES] / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))], ["id", "copies", "vector", "cells"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []

        def packed(rows: pa.Table) -> pa.RecordBatch:
            vectors = rows["vector"].combine_chunks()
            x = unit(_matrix(vectors)) @ axes
            values = [block, rows["id"].to_pylist(), rows["copies"].to_pylist(), vectors.flatten().to_numpy().tobytes(), x.min(0).tolist(), x.max(0).tolist()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["block", "ids", "copies", "data", "low", "high"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                rows = pa.Table.from_batches(held)
                while len(rows) >= BLOCK:
                    yield packed(rows[:BLOCK])
                    block, rows = block + 1, rows[BLOCK:]
                held = rows.to_batches()
        if sum(map(len, held)):
            yield packed(pa.Table.from_batches(held))

    vector = dict(distinct.dtypes)["vector"]
    placed = distinct.select("id", "copies", "vector").mapInArrow(place, f"id bigint, copies bigint, vector {vector}, cells array<int>")
    return placed.repartitionByRange("cells", "id").sortWithinPartitions("cells", "id").select("id", "copies", "vector").mapInArrow(
        pack, "block bigint, ids array<bigint>, copies array<bigint>, data binary, low array<double>, high array<double>")


def _meetings(blocks: DataFrame, width: float) -> DataFrame:
    """Pairs ``i``, ``j`` of sections to join, with each ``block`` of theirs that may be near one of the other's.

    ``blocks`` has the columns ``block``, ``section``, ``low`` and ``high``.
    """
    # Blocks whose boxes share or touch a cell of the first axis may be near.
    cell = [F.floor(F.col(c)[0] / width).cast("int") for c in ("low", "high")]
    boxes = blocks.select("block", "section", "low", "high", F.explode(F.sequence(cell[0] - 1, cell[1] + 1)).alias("cell"))
    x, y = boxes.alias("x"), boxes.alias("y")
    gap = F.zip_with(F.zip_with("x.low", "y.high", lambda p, q: p - q), F.zip_with("y.low", "x.high", lambda p, q: p - q),
                     lambda p, q: F.greatest(p, q, F.lit(0.0)))
    near = F.aggregate(gap, F.lit(0.0), lambda s, g: s + g * g) <= width * width + 1e-9
    pairs = x.join(y, (F.col("x.cell") == F.col("y.cell")) & (F.col("x.block") <= F.col("y.block"))).filter(near)
    sides = F.explode(F.array(*[F.struct(F.col(f"{t}.section").alias("section"), F.col(f"{t}.block").alias("block")) for t in "xy"]))
    return pairs.select(F.col("x.section").alias("i"), F.col("y.section").alias("j"), sides.alias("side")).select("i", "j", "side.*").distinct()


def _join_sections(axes: np.ndarray, number: type, min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Joins the blocks of two sections, or of one: ``id``, ``root`` (a linked id, or its own) and ``links``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ids, copies = (table[c].combine_chunks().flatten().to_numpy() for c in ("ids", "copies"))
        blocks = [unit(np.frombuffer(d.as_buffer(), number).reshape(-1, len(axes)).astype(np.float64)) @ axes for d in table["data"]]
        start = np.cumsum([0, *map(len, blocks)])
        section, alone = table["section"].to_numpy(), table["i"][0].as_py() == table["j"][0].as_py()
        links, root, ends = np.zeros(len(ids)), np.arange(len(ids)), []
        for x, a in enumerate(blocks):
            for y in range(x, len(blocks)):
                if alone or section[x] != section[y]:
                    p, q = join_intervals(a, blocks[y], x == y, min_cosine)
                    if len(p):
                        p, q = p + start[x], q + start[y]
                        links += np.bincount(p, copies[q], len(ids)) + np.bincount(q, copies[p], len(ids))
                        ends.append((p, q))
                        if sum(len(e) for e, _ in ends) > OPEN_LINKS:
                            root, ends = _united(root, ends), []
        root, some = _united(root, ends), np.flatnonzero(links)
        # Roots are the first items of their groups here, whichever ids these have.
        return pa.table({"id": ids[some], "root": ids[root[some]], "links": links[some].astype(np.int64)})
    return run


def _united(root: np.ndarray, ends: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index reachable from each item by these links and those to its ``root``."""
    p, q = (np.concatenate(x) for x in zip((np.arange(len(root)), root), *ends))
    return local_roots(p, q, len(root))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``min_cosine``.

    Returns ``id_col``, ``n_links`` (other rows linked directly) and ``component_id``
    (the smallest id reachable), one row per row of ``vectors``.  Vectors that are null, empty,
    zero or hold a null or non-finite number link with nothing, nor do rows without id.
    Vectors must otherwise have one length.  Equal vectors are compared once.
    """
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    single = dict(vectors.dtypes)[vector_col] == "array<float>"
    given = vectors.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).isNotNull() & sound, F.lit(False)).alias("valid"),
                           F.xxhash64(v).alias("h1"), F.xxhash64(F.lit(1), v).alias("h2"), (F.col(vector_col) if single else v).alias("vector"))
    # Only ids and digests are stored here; the vectors themselves are read again where they are needed.
    rows, good = stored(given.drop("vector"), "vector-digests"), given.filter("valid")
    first = good.select(F.size("vector")).first()
    if first is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    least = [F.min("id").alias("least"), F.count("*").alias("copies")]
    classes = stored(rows.filter("valid").groupBy("h1", "h2").agg(*least), "vector-classes")
    distinct = good.groupBy("h1", "h2").agg(*least, F.first("vector").alias("vector")).withColumnRenamed("least", "id")

    axes, size = principal_axes(good, first[0]), first[0]
    width = float(np.sqrt(2 - 2 * min_cosine))
    blocks = stored(_blocks(distinct, axes, width), "vector-blocks")
    total = blocks.count()
    length = max(1, min(-(-total // SECTIONS), SECTION_NUMBERS // (BLOCK * size)))
    part = F.shiftright("block", 32)
    counts = blocks.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))  # a row per partition
    numbered = blocks.select("block", "low", "high", part.alias("part")).join(before, "part").withColumn(
        "section", F.floor((F.col("before") + F.col("block").bitwiseAND((1 << 32) - 1)) / length))

    sent = _meetings(numbered, width)
    met = sent.join(blocks.select("block", "ids", "copies", "data"), "block").groupBy("i", "j")
    found = stored(met.applyInArrow(_join_sections(axes, np.float32 if single else np.float64, min_cosine),
                                    "id bigint, root bigint, links bigint"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = stored(classes.join(links, classes["least"] == links["id"], "left").drop("id").join(
        groups, F.col("least") == groups["id"], "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "least").alias("component_id")), "vector-groups")
    known = known.withColumn("valid", F.lit(True))
    return rows.join(known, ["h1", "h2", "valid"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings under ``root``; one vector of each is kept."""
    groups = similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
