"""The best documents for each of many queries, without scoring all documents.

One pass over the texts keeps, for each document, how often it holds each query term.
These rows are cut into blocks of documents.  In a block, every term has a posting list of impacts
(its share of a document's score) with a sparse table that gives the maximum of any range at once.
For a query, an interval of documents can't score more than the sum of these range maxima.
The most promising intervals are taken first: the document with the greatest single
impact is scored, and the two intervals beside it are bounded in turn.  The search ends when
no interval can reach the worst of the best documents found so far.

Scores are integers and the search is exact.  Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.llm.storage import stored
from opsframe.llm.text import chunks, span_hashes, words

TOP = 20
# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
GAPS = np.ones(256, bool)
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
# Queries are searched in groups of about so many terms, which bounds what is sent to the tasks.
TERMS_AT_ONCE = 200_000
# Terms times documents of a block, which bounds a task's memory.
CELLS = 1 << 22
# Intervals that a query splits at a time.
FIRST_STEP, LAST_STEP = 4, 256
NO_ID = -1 << 63


def term_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash of each term in a batch of texts, A-Z lower-cased, and the row it stands in."""
    for c in chunks(column):
        starts, ends = words(c, GAPS)
        yield span_hashes(c.data, starts, ends, fold=True), c.text_of(starts) + c.first


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``term`` and ``times``: how often each query holds each of its terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for term, row in term_hashes(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(term.view(np.int64))], ["item", "term"])

    # One null and one missing id are the same query, and repeated rows are one.
    rows = queries.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).distinct()
    return rows.mapInArrow(run, f"item {dict(queries.dtypes)[id_col]}, term bigint").groupBy("item", "term").agg(
        F.count(F.lit(1)).alias("times"))


def occurrences(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``n`` terms, and how often (``times``) which of ``terms`` (``held``, by number), for documents with a term.

    ``terms`` are sorted hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            n = np.zeros(rows, np.int64)
            found = [np.zeros(0, np.int64)]
            for term, row in term_hashes(batch.column(1)):
                n += np.bincount(row, minlength=rows)
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                hit = terms[at] == term
                found.append(row[hit] * len(terms) + at[hit])
            cell, times = np.unique(np.concatenate(found), return_counts=True)
            bounds = pa.array(np.searchsorted(cell, np.arange(rows + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n), pa.ListArray.from_arrays(bounds, pa.array((cell % len(terms)).astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))], ["doc", "n", "held", "times"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc bigint, n bigint, held array<int>, times array<int>").filter("n > 0")


class Block:
    """Posting lists of some documents, ready for range maxima.

    ``first[t, d]`` is where the postings of term ``t`` in documents from ``d`` on begin.
    """

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        held = np.zeros((n_terms, len(ids) + 1), np.int32)
        held[term, doc + 1] = 1
        self.first = np.cumsum(held, dtype=np.int32).reshape(held.shape)
        # highest[k][i] is the posting of greatest impact among the 2**k from i on.
        level = np.arange(len(doc), dtype=np.int32)
        self.highest = [level]
        while 2 << (len(self.highest) - 1) <= len(ids):
            step = 1 << (len(self.highest) - 1)
            ahead = np.minimum(np.arange(len(doc)) + step, max(len(doc) - 1, 0))
            level = np.where(self.impact[level] >= self.impact[level[ahead]], level, level[ahead])
            self.highest.append(level)
        self.highest = np.stack(self.highest)

    def bound(self, terms: np.ndarray, times: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval of documents the greatest possible score, and where to split it."""
        start, end = self.first[terms[:, None], low], self.first[terms[:, None], high]
        some = end > start
        level = np.frexp(np.maximum(end - start, 1).astype(np.float64))[1] - 1
        start = np.where(some, start, 0)
        a, b = self.highest[level, start], self.highest[level, np.where(some, end - (1 << level), 0)]
        best = np.where(self.impact[a] >= self.impact[b], a, b)
        value = np.where(some, self.impact[best] * times[:, None], 0)
        return value.sum(axis=0), self.doc[best[value.argmax(axis=0), np.arange(len(low))]]

    def score(self, terms: np.ndarray, times: np.ndarray, doc: np.ndarray) -> np.ndarray:
        at = self.first[terms[:, None], doc]
        held = self.first[terms[:, None], doc + 1] > at
        return np.where(held, self.impact[np.where(held, at, 0)] * times[:, None], 0).sum(axis=0)

    def search(self, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the documents of this block into ``best``, the scores and ids of the best so far."""
        low, high = np.zeros(1, np.int64), np.full(1, len(self.ids))
        bound, split = self.bound(terms, times, low, high)
        step = FIRST_STEP
        while True:
            least = max(best[0][-1], 1) if len(best[0]) == top else 1
            open_ = np.flatnonzero(bound >= least)  # equal scores count: the smaller id wins
            if not len(open_):
                return best
            if len(open_) < len(bound):
                low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if len(bound) > step:
                order = np.argpartition(-bound, step - 1)
                now, later = order[:step], order[step:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            step = min(2 * step, LAST_STEP)
            doc = split[now]
            scores, ids = np.concatenate([best[0], self.score(terms, times, doc)]), np.concatenate([best[1], self.ids[doc]])
            order = np.lexsort((ids, -scores))[:top]
            best = scores[order], ids[order]
            new_low, new_high = np.concatenate([low[now], doc + 1]), np.concatenate([doc, high[now]])
            some = new_low < new_high
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_split = self.bound(terms, times, new_low, new_high)
            low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])


def blocks(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_all: int) -> Iterator[Block]:
    """Cut a batch of occurrences into blocks of a bounded size, documents of similar length together."""
    ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    held, times = batch.column(2), batch.column(3)
    bounds = held.offsets.to_numpy().astype(np.int64)
    term, count = held.values.to_numpy(), times.values.to_numpy().astype(np.int64)
    # Python numbers: their product may pass 64 bits.
    length = np.array([75 + 25 * int(x) * n_docs // n_all for x in n], np.int64)
    doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
    span = slice(bounds[0], bounds[-1])
    term, count = term[span], count[span]
    impact = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
    place = np.empty(len(ids), np.int64)
    by_length = np.lexsort((ids, n))
    place[by_length] = np.arange(len(ids))
    doc = place[doc]
    size = max(CELLS // max(len(weights), 1), 64)
    for start in range(0, len(ids), size):
        inside = np.flatnonzero((doc >= start) & (doc < start + size) & (impact > 0))
        if len(inside):
            yield Block(ids[by_length[start:start + size]], doc[inside] - start, term[inside], impact[inside], len(weights))


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, doc_id: str = "doc_id", doc_text: str = "text",
           query_id: str = "item_id", query_text: str = "text", terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``top`` documents of highest score for each query: its id, ``rank``, the document's id and ``score``.

    A term is rarer the fewer documents hold it, and counts for less the longer the document is.
    Documents of score 0 are left out; equal scores are ranked by ascending id, null first.
    Null texts hold no term.  Queries that repeat as a whole count once; different texts under one id are
    one query.  Repeated documents are ranked each on their own.  Ids of documents are whole numbers.
    Other columns are ignored.

    The queries are searched in groups of bounded size, each with one pass over the texts.
    """
    spark = docs.sparkSession
    asked = stored(query_terms(queries, query_id, query_text), "query-terms")
    groups = max(1, math.ceil(asked.count() / terms_at_once))
    item_kind = dict(asked.dtypes)["item"]
    found = None
    for group in range(groups):
        part = asked.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).collect()
        result = _search_group(docs, part, top, doc_id, doc_text)
        found = result if found is None else found.unionByName(result)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select(F.col("item").cast(item_kind).alias(query_id), F.col("rank").cast("int").alias("rank"),
                         F.when(F.col("doc") != NO_ID, F.col("doc")).alias(doc_id), "score")


def _search_group(docs: DataFrame, asked: list, top: int, doc_id: str, doc_text: str) -> DataFrame:
    spark = docs.sparkSession
    schema = "item string, doc bigint, score bigint"
    if not asked:
        return spark.createDataFrame([], schema)
    terms = np.unique(np.array([r.term for r in asked], np.int64).view(np.uint64))
    held = stored(occurrences(docs, terms, doc_id, doc_text), "occurrences")
    total = held.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n")).first()
    if not total.docs:
        return spark.createDataFrame([], schema)
    weights = np.zeros(len(terms), np.int64)
    for r in held.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        weights[r.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * r["count"] + 1)))
    by_item: dict = {}
    for r in asked:
        by_item.setdefault(r.item, []).append((np.searchsorted(terms, np.uint64(r.term % (1 << 64))), r.times))
    items = [(None if item is None else str(item), *(np.array(x, np.int64) for x in zip(*held_terms)))
             for item, held_terms in by_item.items()]
    sent = spark.sparkContext.broadcast((items, weights, total.docs, int(total.n)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, n_docs, n_all = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        for batch in batches:
            for block in blocks(batch, weights, n_docs, n_all):
                best = [block.search(t, times, b, top) for (_, t, times), b in zip(items, best)]
        for (item, _, _), (scores, ids) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.string()), pa.array(ids), pa.array(scores)], ["item", "doc", "score"])

    return held.mapInArrow(run, schema)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item under ``root``, the documents that resemble it most."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
