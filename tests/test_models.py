"""Learned models judged on rows they were not trained on."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from opsframe.plans import models as M


def test_late_delivery_model_ranks_held_out_shipments(spark, sf001):
    scored = M.late_delivery_model(spark, sf001)
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert splits["train"] > splits["test"] > 0
    test = scored.filter("split = 'test'").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(test)
    assert auc > 0.68
    assert scored.filter((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0


def test_sentiment_model_beats_majority_on_held_out_tickets(spark, sf001):
    test = M.ticket_sentiment_model(spark, sf001).filter("split = 'test'")
    r = test.agg(F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("acc"),
                 F.avg("label").alias("pos")).first()
    assert r.acc > max(r.pos, 1 - r.pos) + 0.1
