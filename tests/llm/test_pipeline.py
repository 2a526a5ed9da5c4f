"""The corpus pipeline from documents to packed sequences, on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    pieces = corpus_pipeline.run(spark, smallest)
    kept = pieces.select("doc_id").distinct()
    assert kept.join(docs, "doc_id", "left_anti").count() == 0
    assert kept.count() > docs.count() / 4
    fullest = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fullest.filter("n != end or n > 2048").count() == 0
