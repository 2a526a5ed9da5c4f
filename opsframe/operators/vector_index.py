"""A stored index of embeddings, for searches that don't read the whole corpus.

Vectors are assigned to cells around centres, and a question visits only the cells
nearest to it.  Centres are fitted to a sample of about ``SAMPLE`` vectors, but every
vector is indexed.  How many cells a question visits follows from a measurement:
exact answers to about ``MEASURED`` of the indexed vectors show how far down the list of
cells their neighbours lie.

Cells that lie close together form sections, and a question is sent once to each section that
it visits a cell of, however many these are.  A cell that holds much of the corpus
spreads over several sections.  Of equal vectors only as many take part
in a search as one answer can name, and equal questions are answered once.

Vectors that are NULL, empty, of zero norm or not finite throughout are left out, and
only vectors of equal length are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.operators.search import cosine_top_k
from opsframe.session import work_path

SAMPLE = 100_000      # vectors that the centres are fitted to
MEASURED = 256        # vectors whose exact neighbours set the number of visited cells
RECALL = 0.97         # share of these neighbours that lie in visited cells
SECTIONS = 6          # at least, and as many parts of the questions, so that their pairs keep many tasks busy
SECTION_NUMBERS = 1 << 22  # components in a section or part, about: 32 MB
BLOCK = 512           # vectors of a section that are compared at once
ROWS = 1024           # with so many questions
PAIRS = 1 << 16       # of which so many are computed exactly at once
FITTING_STEPS = 10

Centres = dict[int, np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """``passages`` has the columns id, dim, cell, k1, k2 (digest of the vector) and vec."""

    passages: DataFrame
    centres: Centres
    visits: int


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _fit_centres(vectors: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres by spherical k-means; one that loses all its vectors stays where it was."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), cells, replace=False)]
    for _ in range(FITTING_STEPS):
        nearest = np.concatenate([(vectors[a:a + 4096] @ centres.T).argmax(1) for a in range(0, len(vectors), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _nearest_cells(centres: Centres, vector: np.ndarray) -> np.ndarray:
    """Cells from the nearest on; lengths that have no centres share one cell."""
    if len(vector) not in centres:
        return np.zeros(1, np.int64)
    return np.argsort(-(centres[len(vector)] @ _unit(vector[None])[0]), kind="stable")


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length in a list column, the rows that have it, and their unit vectors."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for dim in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dim)
        yield dim, rows, _unit(vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim))


def _with_cell(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Adds the nearest ``cell`` of each vector in ``vec``, the last column."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.zeros(len(batch), np.int32)
            for dim, rows, unit in _by_length(batch.column(batch.num_columns - 1)):
                if dim in shared.value:
                    cell[rows] = (unit @ shared.value[dim].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return vectors.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in vectors.dtypes) + ", cell int")


def _usable(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    vec = F.col(vec_col).cast("array<double>")
    df = df.select(F.col(id_col).cast("bigint").alias("id"), vec.alias("vec")).filter("id is not null and size(vec) > 0")
    bad = F.exists("vec", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    df = df.filter(~bad & F.exists("vec", lambda x: x != 0))
    return df.select("id", F.size("vec").alias("dim"), F.xxhash64("vec").alias("k1"), F.xxhash64(F.lit(1), "vec").alias("k2"), "vec")


def build_index(corpus: DataFrame, path: str, id_col: str = "vec_id", vec_col: str = "embedding", k: int = 5) -> VectorIndex:
    """Index every usable vector of ``corpus`` and store the index in the new folder ``path``."""
    spark = corpus.sparkSession
    usable = _usable(corpus, id_col, vec_col)
    total = usable.count()

    def some(df: DataFrame, rows: int, salt: int) -> DataFrame:
        share = min(1.0, rows / max(total, 1))
        return df.filter(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * rows)

    sample: dict[int, np.ndarray] = {}
    for dim, _, vectors in _by_length(some(usable, SAMPLE, 1).select("vec").toArrow()["vec"].combine_chunks()):
        sample[dim] = vectors
    centres = {}
    for dim, vectors in sample.items():
        share = len(vectors) / sum(map(len, sample.values()))
        cells = int(min(np.sqrt(total * share), len(vectors) / 8))
        if cells > 1:
            centres[dim] = _fit_centres(vectors, cells)
    rows = [(dim, cell, centre.tolist()) for dim, all_ in centres.items() for cell, centre in enumerate(all_)]
    spark.createDataFrame(rows, "dim int, cell int, centre array<double>").write.parquet(f"{path}/centres")
    _with_cell(usable, centres).repartition("dim", "cell", F.pmod("id", F.lit(16))).sortWithinPartitions("dim", "cell") \
        .write.parquet(f"{path}/passages")
    passages = spark.read.parquet(f"{path}/passages")

    asked = some(passages, MEASURED, 2).select("id", "vec")
    exact = cosine_top_k(asked, passages, k, "id", "vec", out_dir=f"{path}/measured")
    cell_of = passages.select(F.col("id").alias("vec_id"), "cell")
    pairs = exact.join(cell_of, "vec_id").join(asked.withColumnRenamed("id", "query_id"), "query_id").select("vec", "cell").toArrow()
    depth = [int(np.flatnonzero(_nearest_cells(centres, np.asarray(v)) == c)[0]) + 1
             for v, c in zip(pairs["vec"].to_pylist(), pairs["cell"].to_pylist())]
    visits = int(np.quantile(depth, RECALL, method="higher")) if depth else 1
    spark.createDataFrame([(visits,)], "visits int").write.parquet(f"{path}/visits")
    return VectorIndex(passages, centres, visits)


def open_index(spark: SparkSession, path: str) -> VectorIndex:
    """The index that ``build_index`` has stored in ``path``."""
    centres: dict[int, list] = {}
    for row in spark.read.parquet(f"{path}/centres").orderBy("dim", "cell").collect():
        centres.setdefault(row.dim, []).append(row.centre)
    visits = spark.read.parquet(f"{path}/visits").first().visits
    return VectorIndex(spark.read.parquet(f"{path}/passages"), {d: np.asarray(c) for d, c in centres.items()}, visits)


def _sections(centres: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last section of each cell; sections are about equally large, and made of cells that lie close together."""
    count = max(SECTIONS, -(-int(sizes.sum()) * centres.shape[1] // SECTION_NUMBERS))
    around = _fit_centres(centres, min(count, len(centres)))
    order = np.argsort((centres @ around.T).argmax(1), kind="stable")
    end = np.cumsum(sizes[order])
    first, last = np.zeros((2, len(sizes)), np.int64)
    first[order] = (end - sizes[order]) * count // max(end[-1], 1)
    last[order] = np.maximum(end - 1, 0) * count // max(end[-1], 1)
    return np.minimum(first, count - 1), np.maximum(last, np.minimum(first, count - 1))


def _best_of_section(k: int, shared: Broadcast) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` most similar vectors of a section for each question that visits it."""
    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})]
        if not len(asked) or not len(held):
            return out[0]
        held = held.sort_by("cell")
        q_ids, reach, c_ids, cell = (t[c].to_numpy() for t, c in ((asked, "id"), (asked, "reach"), (held, "id"), (held, "cell")))
        (dim, _, q), (_, _, c) = (next(_by_length(t["vec"].combine_chunks())) for t in (asked, held))
        rough_q, rough_c = q.astype(np.float32), c.astype(np.float32)
        slack = 3e-7 * (dim + 4)  # more than single precision can be wrong by
        around = shared.value[0].get(dim)
        for a in range(0, len(q), ROWS):
            x, least = q[a:a + ROWS], np.full(len(q[a:a + ROWS]), -2.0)
            i, j, exact = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            found, waiting = [], 0
            for lo in range(0, len(c), BLOCK):
                who = np.arange(len(x))
                if around is not None:
                    who = np.flatnonzero((x @ around[np.unique(cell[lo:lo + BLOCK])].T).max(1) >= reach[a:a + ROWS] - 1e-9)
                near = rough_q[a + who] @ rough_c[lo:lo + BLOCK].T
                floor = least[who]
                new = np.flatnonzero(floor == -2)
                if len(new) and near.shape[1] > k:
                    floor[new] = np.partition(near[new], -k, axis=1)[:, -k]
                p, r = np.divmod(np.flatnonzero(near >= (floor - slack).astype(np.float32)[:, None]), near.shape[1])
                found.append((who[p], r + lo))
                least[who], waiting = floor, waiting + len(p)
                if waiting < 8 * len(x) and lo + BLOCK < len(c):
                    continue
                p, r = (np.concatenate(e) for e in zip(*found))
                found, waiting = [], 0
                cosines = [np.einsum("ij,ij->i", x[p[n:n + PAIRS]], c[r[n:n + PAIRS]]) for n in range(0, len(p), PAIRS)]
                i, j, exact = np.concatenate([i, p]), np.concatenate([j, r]), np.concatenate([exact, *cosines])
                order = np.lexsort([c_ids[j], -exact, i])
                i, j, exact = i[order], j[order], exact[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                least[i[place == k - 1]] = exact[place == k - 1]
                i, j, exact = i[place < k], j[place < k], exact[place < k]
            out.append(pa.table({"query_id": q_ids[a + i], "vec_id": c_ids[j], "similarity": exact}))
        return pa.concat_tables(out)
    return run


def _asked(questions: DataFrame, visits: int, k: int, shared: Broadcast) -> DataFrame:
    """A row for each section that a question visits; ``reach`` is the cosine of the farthest centre visited.

    ``shared`` holds the centres of the index, the sizes of its cells and their sections.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, sizes, sections = shared.value
        for batch in batches:
            for dim, rows, unit in _by_length(batch.column(1)):
                who, section, reach = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.zeros(len(rows))
                if dim in centres:
                    cosines = unit @ centres[dim].T
                    order = np.argsort(-cosines, axis=1, kind="stable")
                    # As many more cells as it takes to meet k vectors.
                    enough = (np.cumsum(sizes[dim][order], axis=1) < k).sum(1) + 1
                    last = np.minimum(np.maximum(visits, enough), len(centres[dim])) - 1
                    reach = cosines[who, order[who, last]]
                    first, end = sections[dim]
                    seen = cosines >= reach[:, None]
                    visited = np.stack([(seen & (first <= s) & (s <= end)).any(1) for s in range(end.max() + 1)], axis=1)
                    who, section = np.nonzero(visited)
                    reach = reach[who]
                some = batch.take(pa.array(rows[who]))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(np.full(len(who), dim, np.int32)), pa.array(section), pa.array(reach), some.column(1)],
                                                 ["id", "dim", "section", "reach", "vec"])

    return questions.select("id", "vec").mapInArrow(visit, "id bigint, dim int, section bigint, reach double, vec array<double>")


def nearest(index: VectorIndex, questions: DataFrame, k: int = 5) -> DataFrame:
    """``query_id`` and ``found``, up to ``k`` indexed vectors for each row ``id``, ``vec`` of ``questions``.

    ``found`` is an array of (similarity, vec_id), best first, ties by smaller id.
    """
    spark = questions.sparkSession
    copies = Window.partitionBy("k1", "k2").orderBy("id")
    corpus = index.passages.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k)
    sizes = {dim: np.zeros(len(c), np.int64) for dim, c in index.centres.items()}
    for row in corpus.groupBy("dim", "cell").count().collect():  # no more rows than centres and vector lengths
        if row.dim in sizes:
            sizes[row.dim][row.cell] = row["count"]
    sections = {dim: _sections(c, sizes[dim]) for dim, c in index.centres.items()}
    shared = spark.sparkContext.broadcast((index.centres, sizes, sections))
    numbers = questions.agg(F.sum(F.size("vec"))).first()[0] or 0
    parts = max(SECTIONS, -(-numbers // SECTION_NUMBERS))
    asked = _asked(questions, index.visits, k, shared).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    spans = [(dim, cell, int(a), int(b)) for dim, (first, last) in sections.items() for cell, (a, b) in enumerate(zip(first, last))]
    spans = spark.createDataFrame(spans, "dim int, cell int, first bigint, last bigint")
    section = F.coalesce(F.col("first") + F.pmod(F.xxhash64("id"), F.col("last") - F.col("first") + 1), F.lit(0))
    held = corpus.join(F.broadcast(spans), ["dim", "cell"], "left").select(
        "id", "dim", section.alias("section"), "cell", "vec", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    keys = ["dim", "section", "part"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        _best_of_section(k, shared), "query_id bigint, vec_id bigint, similarity double")
    order = Window.partitionBy("query_id").orderBy(F.desc("similarity"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    found = F.array_sort(F.collect_list(F.struct("rank", "similarity", "vec_id")))
    return best.groupBy("query_id").agg(F.transform(found, lambda x: F.struct(x.similarity, x.vec_id)).alias("found"))


def related_vectors(index: VectorIndex, k: int = 5) -> DataFrame:
    """The ``k`` most similar other vectors of every indexed one: ``vec_id, rank, related_id, similarity``."""
    classes = index.passages.groupBy("k1", "k2").agg(F.min("id").alias("query_id"))
    first = index.passages.join(classes.select(F.col("query_id").alias("id")), "id", "left_semi")
    # One more than needed, because each vector finds itself or a copy of it.
    found = nearest(index, first, k + 1).join(classes, "query_id")
    rows = index.passages.select("id", "k1", "k2").join(found, ["k1", "k2"])
    others = F.slice(F.filter("found", lambda x: x.vec_id != F.col("id")), 1, k)
    rows = rows.select(F.col("id").alias("vec_id"), F.posexplode(others).alias("at", "r"))
    return rows.select("vec_id", (F.col("at") + 1).alias("rank"), F.col("r.vec_id").alias("related_id"), F.col("r.similarity").alias("similarity"))


def related_passages(spark: SparkSession, embeddings: DataFrame, path: str | None = None, k: int = 5) -> DataFrame:
    """Index all passages under ``path`` (by default a new folder of the work area), and relate them to each other."""
    return related_vectors(build_index(embeddings, path or work_path(spark, "search", "index", fresh=True), k=k), k)
