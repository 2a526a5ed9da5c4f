"""Languages of documents as mixtures, inferred from n-gram likelihoods.

Training counts, per language, every run of one to three characters of the texts, so that
scripts without spaces between words give as much evidence as others; Spark sums the
counts over all labelled documents.  A document is then explained as a mixture of
languages: expectation-maximisation estimates which share of its n-grams each
language accounts for, first among all languages, then among its strongest
one, two and three.  The set with the best penalised likelihood is its answer, so
a foreign quotation counts only if the text can't be explained without it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.text import FIRST_BYTES, SPACE, Chunk, chunks, constants, eight_bytes

BUCKETS = 1 << 16
N = 3  # characters of the longest n-grams
OVERLAP = N * (N + 1) // 2  # n-grams that hold the same character
BLOCK = 1 << 19  # bytes whose n-grams are held at a time
# Bytes of a character by its first byte; 0 for the bytes that follow.
WIDTH = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])
SMOOTHING = 0.5
ROUNDS = 5
MAX_SET = 3
UNDETERMINED = "und"


def ngrams(c: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams and the text of each, by length and the block in which they end.

    White space of any length counts as one space, which is no n-gram by itself.
    """
    data = np.where(SPACE[c.data], np.uint8(0x20), c.data)
    width = WIDTH[data]
    held = width > 0
    held[1:] &= (data[1:] != 0x20) | (data[:-1] != 0x20)
    held[c.bounds[:-1][np.diff(c.bounds) > 0]] = True
    view, factors = eight_bytes(data, fold=True), constants(N, 7).astype(np.uint32)
    char, text = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    for begin in range(0, len(data), BLOCK):
        at = begin + np.flatnonzero(held[begin:begin + BLOCK])
        old = len(char)
        char = np.append(char, (view[at] & FIRST_BYTES[width[at]]).astype(np.uint32))
        text = np.append(text, np.repeat(np.arange(c.rows, dtype=np.uint32), c.per_text(at)))
        total = np.zeros(len(char), np.uint32)
        for k in range(min(N, len(char))):
            # Each n-gram stands at its last character.
            total = total[min(k, 1):] + char[:len(char) - k] * factors[k]
            own = text[k:]
            whole = own == text[:len(text) - k] if k else char != 0x20
            whole[:max(0, old - k)] = False
            mixed = (total ^ (total >> np.uint32(15))) * factors[0]
            yield mixed[whole] >> np.uint32(16), own[whole]
        char, text = char[1 - N:], text[1 - N:]


def counted(c: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of each text, in order of text: text, bucket and count."""
    kind = np.uint32 if c.rows <= 1 << 16 else np.uint64
    keys, n, new, held = np.zeros(0, kind), np.zeros(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        found, more = np.unique(np.concatenate(new), return_counts=True)
        if not len(keys):
            return found, more
        both, place = np.unique(np.append(keys, found), return_inverse=True)
        return both, np.bincount(place, np.append(n, more)).astype(np.int64)

    for bucket, text in ngrams(c):
        new.append(text.astype(kind) * kind(BUCKETS) + bucket)
        held += len(bucket)
        if held > N * BLOCK:
            keys, n = merge()
            new, held = [], 0
    if new:
        keys, n = merge()
    return (keys // kind(BUCKETS)).astype(np.int64), (keys % kind(BUCKETS)).astype(np.int64), n


def ngram_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``bucket`` and ``n`` over all documents with a text and a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for c in chunks(batch.column(0)):
                for bucket, text in ngrams(c):
                    cut = np.searchsorted(text, np.arange(c.rows + 1, dtype=np.uint32))
                    for k in np.flatnonzero(np.diff(cut)):
                        np.add.at(counts[langs[c.first + k]], bucket[cut[k]:cut[k + 1]], 1)
        for lang, n in counts.items():
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(held), pa.array(n[held])], ["lang", "bucket", "n"])

    known = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    return known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).mapInArrow(
        run, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, and for each (rows) the probability of every n-gram bucket (columns).

    The driver receives at most ``BUCKETS`` numbers per language.
    """
    counts = ngram_counts(docs, text_col, lang_col).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    place = {lang: i for i, lang in enumerate(langs)}
    table[[place[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return langs, (table / table.sum(1, keepdims=True)).astype(np.float32)


def _explain(p: np.ndarray, n: np.ndarray, size: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation for many texts at once: new shares, log-likelihoods.

    ``p`` has a row per language and a column per different n-gram, in order of text, and
    ``n`` its count; ``size`` says how many columns each text has, and ``shares`` has a
    column per text.
    """
    starts = np.cumsum(size) - size
    total_n = np.add.reduceat(n, starts)
    for _ in range(rounds):
        joint = [row * np.repeat(share, size) for row, share in zip(p, shares)]
        scale = n / np.maximum(sum(joint), 1e-30)
        shares = np.stack([np.add.reduceat(row * scale, starts) for row in joint]) / total_n
    total = sum(row * np.repeat(share, size) for row, share in zip(p, shares))
    return shares, np.add.reduceat(n * np.log(np.maximum(total, 1e-30)), starts, dtype=np.float64)


def mixtures(c: Chunk, model: np.ndarray) -> np.ndarray:
    """Each text's language shares (0 outside its set); all 0 without words."""
    out = np.zeros((c.rows, len(model)), np.float32)
    text, bucket, n = counted(c)
    if not len(bucket) or not len(model):
        return out
    rows, size = np.unique(text, return_counts=True)
    n = n.astype(np.float32)
    # N-grams that share characters repeat each other's evidence.
    evidence = np.bincount(text, n)[rows] / OVERLAP
    p = np.take(model, bucket, axis=1)
    full, _ = _explain(p, n, size, np.full((len(model), len(rows)), 1 / len(model), np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
    best = np.full(len(rows), -np.inf)
    for k in range(1, min(MAX_SET, len(model)) + 1):
        some = np.where(rank < k, np.maximum(full, 1e-3), 0).astype(np.float32)
        shares, likelihood = _explain(p, n, size, some / some.sum(0), 1 if k > 1 else 0)
        likelihood = likelihood / OVERLAP - k * np.log(evidence + 1)
        better = likelihood > best
        best[better] = likelihood[better]
        out[rows[better]] = shares.T[better]
    return out


def predict_languages(docs: DataFrame, langs: list[str], model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language set of every document, strongest first.

    Returns ``id_col``, ``lang_pred``, ``score`` (its share of the text) and ``mixture``, an
    array of ``lang`` and ``share``.  Texts that are null or hold no letter are ``und``,
    with score 0 and no mixture.  Repeated ids are judged row by row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spec = f"`{id_col}` {dict(docs.dtypes)[id_col]}, lang_pred string, score double, mixture array<struct<lang:string,share:double>>"
    mixture_type = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One n-gram takes a number per language, several times over.
            for c in chunks(batch.column(1), max(1 << 14, (1 << 20) // max(4, len(langs)))):
                texts, out = batch.column(1).slice(c.first, c.rows).to_pylist(), []
                for text, shares in zip(texts, mixtures(c, shared.value).tolist()):
                    found = sorted(((s, langs[i]) for i, s in enumerate(shares) if s > 0), key=lambda x: (-x[0], x[1]))
                    out.append([{"lang": x, "share": s} for s, x in found] if found and any(map(str.isalpha, text)) else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(c.first, c.rows), pa.array([m[0]["lang"] if m else UNDETERMINED for m in out]),
                     pa.array([min(1.0, m[0]["share"]) if m else 0.0 for m in out]), pa.array(out, mixture_type)],
                    [id_col, "lang_pred", "score", "mixture"])

    return docs.select(id_col, text_col).mapInArrow(run, spec)


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document under ``root``; a quarter of them is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    langs, model = language_model(docs.filter(~held_out(F.col("doc_id"), 4)))
    return predict_languages(docs, langs, model).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
