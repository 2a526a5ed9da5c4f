"""From raw documents to packed training sequences.

Each stage reads all that the one before it kept, as stored Parquet::

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.lines import drop_repeated_lines
from opsframe.llm.mixing import mix_sources
from opsframe.llm.packing import pack_documents
from opsframe.llm.quality import clean_documents
from opsframe.llm.similar_texts import keep_one_of_each
from opsframe.llm.storage import stored


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and documents that lose too much by it."""
    return _with_size(clean_documents(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep a line that several documents share only in the first of these."""
    return _with_size(drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or sample documents so that sources meet their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of one length."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
