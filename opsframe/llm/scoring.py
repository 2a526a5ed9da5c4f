"""How likely texts are under a language model learnt from the whole corpus.

Half of each word's probability comes from its count, as in the plain unigram score beside it, and half
from its subwords, each of them predicted by causal self-attention over those before it.

Everything is learnt from all training texts, in Spark.  Tasks count words and pairs of subwords, and
Spark sums these.  Then each task trains the attention on every window of every text it holds,
all from one start, and the model is the mean of what they find.  No text leaves its task.

Tasks get the words that are frequent enough to be worth it as a table of bounded size.  They send the others,
by hash, to the place where these are counted, and get back one sum per document, so the counts of rare
words are just as exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm import attention
from opsframe.llm.languages import held_out
from opsframe.llm.storage import stored
from opsframe.llm.subwords import encoder, vocabulary_path
from opsframe.llm.text import Chunk, chunks, find, repeats, span_hashes, words

# Words of at least this share of all training words are looked up in the tasks: at most a million are.
FREQUENT_SHARE = 1e-6
SYMBOLS = 2048  # 0: end of a text; then the most frequent subwords; last: any other
OTHER = SYMBOLS - 1
MAX_IDS = 1 << 16


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (A-Z lower-cased) and ``n`` over all texts in ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for c in chunks(batch.column(0), 8 << 20):
                start, end = words(c)
                first, n = repeats(span_hashes(c.data, start, end, True))
                raw = c.data.tobytes().lower()
                found = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def subword_counts(counts: DataFrame, vocabulary: str) -> np.ndarray:
    """How often each subword id occurs in words with these ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(MAX_IDS, np.int64)
        for batch in batches:
            n = batch.column(1).to_numpy()
            for c in chunks(batch.column(0)):
                ids, before = encoder(vocabulary).encode(c)
                total += np.bincount(ids, np.repeat(n[c.first:c.first + c.rows], np.diff(before)), MAX_IDS).astype(np.int64)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = counts.select("word", "n").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(MAX_IDS, np.int64)
    total[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return total


@dataclass
class Symbols:
    """Subword ids as a few symbols, and what an id's probability lacks beside that of its symbol."""

    vocabulary: str
    symbol: np.ndarray
    rest: np.ndarray  # log10, by id

    @classmethod
    def of(cls, vocabulary: str, n: np.ndarray) -> Symbols:
        common = np.argsort(-n, kind="stable")[:min(OTHER - 1, np.count_nonzero(n))]
        symbol = np.full(len(n), OTHER, np.int32)
        symbol[common] = np.arange(1, len(common) + 1)
        others = np.where(symbol == OTHER, n + 1, 0)
        return cls(vocabulary, symbol, np.where(symbol == OTHER, np.log10(np.maximum(others, 1) / max(others.sum(), 1)), 0.0))

    def read(self, c: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The texts of a chunk as symbols, each with an end, and their lengths."""
        ids, before = encoder(self.vocabulary).encode(c)
        return np.insert(self.symbol[ids], before[1:], attention.END), np.diff(before) + 1


def pair_counts(texts: DataFrame, symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """How often each symbol follows another at once, and a little later."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once, later = np.zeros((2, SYMBOLS, SYMBOLS), np.int64)
        for batch in batches:
            for c in chunks(batch.column(0)):
                x, lengths = symbols.read(c)
                np.add.at(at_once.reshape(-1), attention.shifted(x, lengths).astype(np.int64) * SYMBOLS + x, 1)
                attention.near_pairs(x, lengths, SYMBOLS, later)
        cells = np.flatnonzero(np.logical_or(at_once, later))
        for k in range(0, len(cells), 1 << 16):
            some = cells[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(at_once.ravel()[some]), pa.array(later.ravel()[some])], ["cell", "a", "b"])

    # There are SYMBOLS**2 cells at most, however large the corpus.
    rows = texts.mapInArrow(run, "cell bigint, a bigint, b bigint").groupBy("cell").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()
    out = np.zeros((2, SYMBOLS**2))
    out[:, rows["cell"].to_numpy()] = rows["a"].to_numpy(), rows["b"].to_numpy()
    return out[0].reshape(SYMBOLS, -1), out[1].reshape(SYMBOLS, -1)


def train(texts: DataFrame, symbols: Symbols, start: attention.Attention) -> attention.Attention:
    """Train on every window of every text, in the tasks that hold them, and average."""
    sent = texts.sparkSession.sparkContext.broadcast(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, rng = attention.Trainer(sent.value), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for c in chunks(batch.column(0)):
                trainer.learn(*symbols.read(c), 1.0, rng)
        yield pa.RecordBatch.from_arrays([pa.array([trainer.steps]), pa.array([trainer.total.tobytes()], pa.binary())], ["steps", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, total = 0, np.zeros(len(sent.value.trained()))
        for batch in batches:
            for n, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                steps, total = steps + n, total + np.frombuffer(values)
        yield pa.RecordBatch.from_arrays([pa.array([steps]), pa.array([total.tobytes()], pa.binary())], ["steps", "total"])

    kind = "steps bigint, total binary"
    # The tasks' sums are added up in a few tasks first, so the driver gets a fixed number of them.
    rows = texts.mapInArrow(run, kind).repartition(16).mapInArrow(add, kind).toArrow().to_pylist()
    steps = sum(r["steps"] for r in rows)
    return start.with_trained(sum(np.frombuffer(r["total"]) for r in rows) / steps) if steps else start


@dataclass
class WordModel:
    """What every task needs; its size doesn't depend on the corpus."""

    symbols: Symbols
    context: attention.Attention
    hashes: np.ndarray  # of the frequent words, sorted
    counts: np.ndarray  # of the same words
    whole: int          # what counts are shares of: all training words and ends, and one for each different one

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of the frequent words among ``hashes``, 0 for others."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(find(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[at], 0)

    def mixed(self, counts: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """log10 probability of words by half their share and half their subwords (``spelt``, log10)."""
        return np.log(((counts + 1) / self.whole + np.exp(spelt * np.log(10))) / 2) / np.log(10)

    def score(self, c: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash, frequent count and log10 probability by its subwords of each word; that of each text's end."""
        start, hashes, ids, before = encoder(self.symbols.vocabulary).encode_words(c)
        ends = before[np.searchsorted(start, c.bounds)]
        stream, lengths = np.insert(self.symbols.symbol[ids], ends[1:], attention.END), np.diff(ends) + 1
        cost = attention.next_log10(self.context, stream, lengths)
        last = np.cumsum(lengths) - 1
        spelt = np.concatenate([[0.0], np.cumsum(np.delete(cost, last) + self.symbols.rest[ids], dtype=np.float64)])
        return c.text_of(start), hashes, self.known(hashes), np.diff(spelt[before]), cost[last].astype(np.float64)


def learn(training: DataFrame, counts: DataFrame, total: int, whole: int, vocabulary: str) -> WordModel:
    """The model of all texts in ``training``, whose ``total`` words have these ``counts``."""
    symbols = Symbols.of(vocabulary, subword_counts(counts, vocabulary))
    context = train(training, symbols, attention.untrained(*pair_counts(training, symbols)))
    frequent = counts.filter(F.col("n") >= FREQUENT_SHARE * total).toArrow()
    hashes = [np.zeros(0, np.uint64)]
    for c in chunks(frequent["word"].combine_chunks()):
        hashes.append(span_hashes(c.data, c.bounds[:-1], c.bounds[1:], True))
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    return WordModel(symbols, context, hashes[order], frequent["n"].to_numpy()[order], whole)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text",
                tokenizers: str | None = None) -> DataFrame:
    """Model and unigram scores of all texts, learnt from the rows where ``learns`` holds.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10, unigrams with one added to each count) and ``score``
    (log10 probability under the model).  Null and empty texts are just an end.
    Rows that share an id are scored one by one; other columns are ignored.
    """
    spark, vocabulary = docs.sparkSession, vocabulary_path(tokenizers)
    kind = dict(docs.dtypes)[id_col]
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    training = docs.filter("learns")
    counts = stored(word_counts(training), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_texts = training.count()
    whole = total + n_texts + distinct + 2  # the end of a text is one more word, and so is any unseen one
    shared = spark.sparkContext.broadcast(learn(training.select("text"), counts, total, whole, vocabulary))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 20_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for c in chunks(batch.column(1)):
                text, hashes, seen, spelt, end = shared.value.score(c)
                n = np.bincount(text, minlength=c.rows) + 1
                known = np.bincount(text, seen > 0, c.rows) + (n_texts > 0)
                base = np.bincount(text, np.log10(seen + 1.0), c.rows) + np.log10(n_texts + 1)
                score = np.bincount(text, np.where(seen > 0, shared.value.mixed(seen, spelt), 0), c.rows)
                score += shared.value.mixed(np.full(c.rows, n_texts), end)
                train = batch.column(2).slice(c.first, c.rows).to_numpy(zero_copy_only=False)
                rows = [(-1, np.stack([n, known, base, score]).tobytes(), b"", b"", b"", batch.column(0).slice(c.first, c.rows).to_pylist())]
                rare = np.flatnonzero(seen == 0)
                part = (hashes[rare] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(cuts)):
                    own = rare[order[cuts[p]:cuts[p + 1]]]
                    rows.append((int(p), hashes[own].tobytes(), text[own].astype(np.uint32).tobytes(), train[text[own]].tobytes(),
                                 spelt[own].astype(np.float32).tobytes(), None))
                names = ["block", "part", "a", "b", "c", "d", "ids"]
                types = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.list_(batch.schema.field(0).type)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip([[block] * len(rows), *zip(*rows)], types)], names)
                block += 1

    def count(table: pa.Table) -> pa.Table:
        """Sums over each document's rare words, whose counts are complete here."""
        hashes, text, train, spelt = (np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()])
                                      for c, t in (("a", np.uint64), ("b", np.uint32), ("c", bool), ("d", np.float32)))
        kinds = np.sort(hashes)
        which = find(kinds[np.diff(kinds, prepend=~kinds[:1]) != 0], hashes)
        seen = np.bincount(which, train)[which]
        score = shared.value.mixed(seen, spelt.astype(np.float64))
        sums, out, at = np.stack([seen > 0, np.log10(seen + 1), score]), [], 0
        for x in table["b"].to_pylist():
            own = slice(at, at := at + len(x) // 4)
            first = np.flatnonzero(np.diff(text[own], prepend=~text[own][:1]))  # words lie in the order of their texts
            out.append((text[own][first].tobytes(), np.add.reduceat(sums[:, own], first, axis=1).tobytes()))
        return pa.table({"block": table["block"], "part": table["part"], "a": pa.array([x for _, x in out], pa.binary()),
                         "b": pa.array([x for x, _ in out], pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["part"] < 0)
        n, known, base, score = np.frombuffer(own["a"]).reshape(4, -1).copy()
        for r in rows:
            if r["part"] >= 0:
                who = np.frombuffer(r["b"], np.uint32)
                for sums, more in zip((known, base, score), np.frombuffer(r["a"]).reshape(3, -1)):
                    sums[who] += more
        base -= n * np.log10(whole)
        ids = pa.array(own["ids"], table.schema.field("ids").type.value_type)
        return pa.table({"id": ids, "n_tokens": n.astype(np.int64), "n_known": known.astype(np.int64), "base_score": base, "score": score})

    scored = stored(docs.mapInArrow(run, f"block bigint, part bigint, a binary, b binary, c binary, d binary, ids array<{kind}>"), "scored")
    rare = scored.filter("part >= 0").groupBy("part").applyInArrow(count, "block bigint, part bigint, a binary, b binary")
    own = scored.filter("part < 0").select("block", "part", "a", "b", "ids")
    blocks = own.unionByName(rare, allowMissingColumns=True).groupBy("block")
    out = blocks.applyInArrow(finish, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return out.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total + n_texts).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document under ``root``; a seventh of them is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = held_out(F.col("doc_id"), 7)
    return score_texts(docs, ~out).withColumn("held_out", out)
