"""Return requests: most-returned products and rule-based approval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.text import clean_label
from opsframe.functions.time import utc_date
from opsframe.operators.dedup import distinct_by_key
from opsframe.operators.joins import bounded_broadcast
from opsframe.operators.shipping import current_shipments


def top_returns(returns: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Each owner client's ``k`` most-returned SKUs and their most common reason.

    Counts are built bottom-up (per SKU and reason, then per SKU), so the
    ranking window only sees one row per SKU of a client.
    """
    r = distinct_by_key(returns, "return_id", keep=["sku", "reason"]).filter(F.col("sku").isNotNull())
    owners = bounded_broadcast(catalog.select("sku", "client_id"))
    r = r.drop("client_id").join(owners, "sku").select(
        "client_id", "sku", clean_label("reason").alias("reason"))
    per_reason = r.groupBy("client_id", "sku", "reason").agg(F.count(F.lit(1)).alias("n"))
    per_sku = per_reason.groupBy("client_id", "sku").agg(
        F.sum("n").alias("returns"),
        F.min_by("reason", F.when(F.col("reason").isNotNull(),
                                  F.struct((-F.col("n")).alias("neg"), F.col("reason")))).alias("top_reason"),
    )
    w = Window.partitionBy("client_id").orderBy(F.col("returns").desc(), F.col("sku").asc())
    return per_sku.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "client_id", F.col("rank").cast("int").alias("rank"), "sku",
        F.col("returns").cast("long").alias("returns"), "top_reason")


def approve_returns(returns: DataFrame, shipments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Decide each return by its client's rules.

    First match wins: ``review``/``no_rule`` when the client is unknown or
    has no rule; ``review``/``no_delivery`` when the shipment is unknown or
    undelivered; ``reject``/``too_late`` past the age limit;
    ``review``/``over_value`` above the value cap or with no value; else
    ``approve``/``ok``.
    """
    r = distinct_by_key(returns, "return_id",
                        keep=["shipment_id", "client_id", "requested_at", "value_cents"]).select(
        "return_id", "shipment_id", F.col("client_id").alias("r_client"), "requested_at", "value_cents")
    s = current_shipments(shipments, "client_id", "delivered_at").select(
        "shipment_id", F.col("client_id").alias("s_client"), "delivered_at",
        F.lit(True).alias("s_known"))
    a = bounded_broadcast(accounts.select(
        F.col("client_id").alias("a_client"), "return_max_age_days", "return_max_value_cents",
        F.lit(True).alias("a_known")))
    j = r.join(s, "shipment_id", "left").withColumn("client_id", F.coalesce("r_client", "s_client"))
    j = j.join(a, j.client_id == a.a_client, "left")
    age = F.datediff(utc_date("requested_at"), utc_date("delivered_at"))
    max_age, cap = F.col("return_max_age_days"), F.col("return_max_value_cents")
    no_rule = F.col("a_known").isNull() | (max_age.isNull() & cap.isNull())
    no_delivery = F.col("s_known").isNull() | F.col("delivered_at").isNull()
    too_late = max_age.isNotNull() & (age > max_age)
    over = cap.isNotNull() & (F.col("value_cents").isNull() | (F.col("value_cents") > cap))
    reason = F.when(no_rule, "no_rule").when(no_delivery, "no_delivery") \
        .when(F.coalesce(too_late, F.lit(False)), "too_late").when(over, "over_value").otherwise("ok")
    decision = F.when(reason.isin("no_rule", "no_delivery", "over_value"), "review") \
        .when(reason == "too_late", "reject").otherwise("approve")
    return j.select("return_id", "client_id", age.cast("int").alias("age_days"),
                    decision.alias("decision"), reason.alias("reason"))
