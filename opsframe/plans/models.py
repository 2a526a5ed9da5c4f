"""Learned models with Spark ML: late-delivery risk and frustrated messages.

Both train a logistic regression inside a Spark ML pipeline, so feature
building, fitting and scoring all run distributed; only model
coefficients live on the driver.  Each returns every scored row with the
split it belongs to, so held-out quality can be measured from the output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.text import clean_country, clean_label
from opsframe.functions.time import hours_between, utc_date
from opsframe.operators.dedup import distinct_by_key
from opsframe.operators.shipping import late_flags
from opsframe.session import checkpoint_root
from opsframe.sources.tables import read_table

LATE_CATEGORICAL = ("carrier", "service_level", "origin_warehouse", "dest_country", "weekday")
LATE_NUMERIC = ("weight", "weight_missing", "lead_days", "hours_to_pick", "hours_to_label", "unlogged", "days_left")


def shipment_features(shipments: DataFrame, handling: DataFrame) -> DataFrame:
    """Current shipments with model features and the ``late`` label where known.

    Everything is known when the parcel is ready to leave: what was ordered, how long the warehouse
    took to pick and label it, and how many days are then left.  Nothing from later on is used.
    """
    ready = handling.groupBy("shipment_id").agg(F.min("picked_at").alias("picked_at"), F.min("label_printed_at").alias("label_at"))
    s = late_flags(shipments).join(ready, "shipment_id", "left")
    created = utc_date("created_at")
    done = F.coalesce("label_at", "picked_at")
    return s.select(
        "shipment_id", "created_at",
        F.coalesce(clean_label("carrier"), F.lit("unassigned")).alias("carrier"),
        "service_level", "origin_warehouse",
        clean_country("dest_country").alias("dest_country"),
        F.dayofweek(created).cast("string").alias("weekday"),
        F.coalesce("weight_kg", F.lit(0.0)).alias("weight"),
        F.when(F.col("weight_kg").isNull(), 1.0).otherwise(0.0).alias("weight_missing"),
        F.coalesce(F.datediff("promised_date", created), F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce(hours_between("picked_at", "created_at"), F.lit(0.0)).alias("hours_to_pick"),
        F.coalesce(hours_between("label_at", "created_at"), hours_between("picked_at", "created_at"), F.lit(0.0)).alias("hours_to_label"),
        F.when(done.isNull(), 1.0).otherwise(0.0).alias("unlogged"),
        F.coalesce(F.datediff("promised_date", utc_date(F.coalesce(done, "created_at"))), F.lit(0)).cast("double").alias("days_left"),
        F.col("late").cast("double").alias("label"),
    )


def late_delivery_model(spark: SparkSession, root: str, holdout_share: float = 0.2) -> DataFrame:
    """Probability that a shipment arrives after its promised day, as of when it is ready to leave.

    Trains on the earlier deliveries and holds out the latest
    ``holdout_share`` by creation time, as a forecast for new shipments
    would be used.  Returns ``shipment_id, split, label, p_late`` where
    split is ``train``, ``test`` or ``open`` (outcome not known yet).
    """
    checkpoint_root(spark)
    feats = shipment_features(read_table(spark, root, "shipments"), read_table(spark, root, "shipment_handling")).checkpoint()
    known = feats.filter(F.col("label").isNotNull())
    cutoff = known.agg(F.percentile_approx(F.unix_micros("created_at"), 1.0 - holdout_share, 10_000)
                       .alias("c")).first()["c"]
    split = F.when(F.col("label").isNull(), "open") \
        .when(F.unix_micros("created_at") <= F.lit(cutoff), "train").otherwise("test")
    feats = feats.withColumn("split", split)
    # One indexer over all categorical columns: a single pass finds every vocabulary.
    stages = [StringIndexer(inputCols=list(LATE_CATEGORICAL), outputCols=[f"{c}_ix" for c in LATE_CATEGORICAL],
                            handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in LATE_CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in LATE_CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in LATE_CATEGORICAL] + list(LATE_NUMERIC),
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01))
    model = Pipeline(stages=stages).fit(feats.filter(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("shipment_id", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_late"))


def ticket_sentiment_model(spark: SparkSession, root: str, holdout_share: float = 0.2) -> DataFrame:
    """Text classifier of frustrated support messages.

    Learns from people's verdicts: a ticket counts as frustrated if most of its reviewers said so; where they
    are divided or could not tell, it has no label.  Features are the TF-IDF weights of the words in
    subject and body.  Labelled tickets are split by a hash of their id into ``train`` and ``test``;
    the others are ``open``.  Returns ``ticket_id, split, label, p_frustrated, predicted``.
    """
    checkpoint_root(spark)
    tickets = distinct_by_key(read_table(spark, root, "tickets"), "ticket_id", keep=["subject", "body"])
    verdicts = distinct_by_key(read_table(spark, root, "ticket_reviews"), "review_id", keep=["ticket_id", "frustrated"])
    share = F.avg(F.col("frustrated").cast("double"))
    labels = verdicts.groupBy("ticket_id").agg(F.when(share != 0.5, F.round(share)).alias("label"))
    text = tickets.select("ticket_id", F.concat_ws(" ", "subject", "body").alias("text"))
    data = text.join(labels, "ticket_id", "left")
    bucket = F.pmod(F.xxhash64("ticket_id"), F.lit(1000)) / F.lit(1000.0)
    split = F.when(F.isnull("label"), "open").when(bucket < holdout_share, "test").otherwise("train")
    # Stored once in the shared checkpoint folder: fitting IDF, fitting the
    # regression and scoring each read it, instead of joining the tables three times.
    data = data.withColumn("split", split).checkpoint()
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001),
    ])
    model = pipe.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("ticket_id", "split", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_frustrated"),
                         F.col("prediction").cast("int").alias("predicted"))
