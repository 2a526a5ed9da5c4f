"""Removal of lines that several documents share, with Spark functions only.

Every line of enough length becomes one small row: a 128-bit hash of its key,
its document and its position.  The rows are range-partitioned by hash,
document and position, so a line that occurs in a large share of all documents
spreads over many partitions, and each partition reads its rows in order and
sees at once which document came first.  Only the lines at partition edges
concern more than one partition; there are at most two per partition, and
their first documents are exchanged as a small table.  What comes back to
the documents is no text but a sparse bitmap of the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters other than A-Z that lower() would change too.
OTHER_CAPITALS = r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]"
MIN_KEY_CHARS = 10
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased.

    ``lower`` is several times faster than ``translate`` and does the same unless
    the line holds other capitals, which only a line with non-ASCII letters can.
    """
    bare = F.btrim(line, F.lit(SPACE))
    other = (F.octet_length(bare) != F.char_length(bare)) & bare.rlike(OTHER_CAPITALS)
    return F.when(other, F.translate(bare, UPPER, LOWER)).otherwise(F.lower(bare))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Bitmaps of the lines that also occur in a document of smaller id.

    Returns ``doc``, ``text_hash`` and ``dropped``, a map from word number to a
    64-bit word in which bit *b* of word *w* stands for line ``64 * w + b``;
    words without a dropped line are left out.  Documents that lose nothing
    have no row.  A null id counts as the smallest.  Rows that share id and
    text are copies and get the same bitmap.
    """
    key = line_key(F.col("line"))
    seen = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"),
                    F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
        .filter(F.char_length(F.btrim("line", F.lit(SPACE))) >= min_key_chars)
        .select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc", "text_hash", "pos")
    )
    order = ["h1", "h2", "doc", "text_hash", "pos"]
    seen = stored(seen, "line-hashes").repartitionByRange(*order)
    seen = stored(seen.withColumn("part", F.spark_partition_id()), "line-parts")

    # Within a partition, the first document of a hash; across partitions only the
    # smallest and the largest hash of each can go on.
    edges = seen.groupBy("part").agg(F.min(F.struct("h1", "h2")).alias("low"), F.max(F.struct("h1", "h2")).alias("high"))
    keys = edges.select(F.explode(F.array("low", "high")).alias("k")).select("k.h1", "k.h2").distinct()
    edge_first = (
        seen.join(F.broadcast(keys), ["h1", "h2"])
        .groupBy("h1", "h2").agg(F.min("doc").alias("least"), F.bool_or(F.isnull("doc")).alias("null_first"))
        .select("h1", "h2", F.lit(True).alias("edge"), F.when(~F.col("null_first"), F.col("least")).alias("edge_first"))
    )
    run = Window.partitionBy("part", "h1", "h2").orderBy("doc", "text_hash", "pos")
    dropped = (
        seen.withColumn("first", F.first("doc").over(run))
        .join(F.broadcast(edge_first), ["h1", "h2"], "left")
        .filter(~F.col("doc").eqNullSafe(F.when(F.col("edge"), F.col("edge_first")).otherwise(F.col("first"))))
    )
    word = F.floor(F.col("pos") / WORD_BITS).cast("int")
    return (
        dropped.groupBy("doc", "text_hash", word.alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits"))
        .groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_key_chars: int = MIN_KEY_CHARS, counts: bool = False) -> DataFrame:
    """Delete lines found in several documents from all but the first of these.

    Lines are compared by ``line_key``; keys under ``min_key_chars`` code points
    stay, and so do repeats within the first document.  Every row and column of
    ``docs`` comes back with the remaining lines of the text joined by newlines;
    a null text is one empty line and comes back empty.  ``counts`` adds ``n_lines``
    (before) and ``n_dropped``, replacing columns of those names.
    """
    lost = repeated_lines(docs, id_col, text_col, min_key_chars).select(
        F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    text, gone = docs[text_col], lost["_dropped"]
    joined = docs.join(lost, docs[id_col].eqNullSafe(lost["_doc"]) & (F.xxhash64(text) == lost["_hash"]), "left")

    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(gone[F.floor(i / WORD_BITS).cast("int")], F.lit(0).cast("bigint"))
        return F.getbit(word, i % WORD_BITS) == 0

    rest = F.when(gone.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(_lines(text), stays), "\n"))
    new = {text_col: rest}
    if counts:
        new["n_lines"] = F.size(_lines(text)).cast("bigint")
        new["n_dropped"] = F.coalesce(
            F.aggregate(F.map_values(gone), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits)),
            F.lit(0).cast("bigint"))
    own = [new.pop(c).alias(c) if c in new else docs[c] for c in docs.columns]
    return joined.select(*own, *(c.alias(name) for name, c in new.items()))


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``root``: lines, lines dropped, and a SHA-256 of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, counts=True).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
