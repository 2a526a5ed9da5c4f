"""Answers to support tickets that ask for a parcel or a return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.operators.dedup import distinct_by_key
from opsframe.operators.returns import approve_returns
from opsframe.operators.running import as_known_then
from opsframe.operators.shipping import current_shipments
from opsframe.operators.tracking import clean_scans


def ticket_parcel_answers(tickets: DataFrame, shipments: DataFrame, events: DataFrame, returns: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """Parcel status and latest return of each ticket, as known when the ticket was opened.

    A scan counts if it had been received by then; of these the one that happened last gives
    the status.  What was not known, or a ticket without a shipment, is null.
    """
    asked = distinct_by_key(tickets, "ticket_id", keep=["shipment_id", "opened_at"])
    parcels = current_shipments(shipments, "tracking_number").select("shipment_id", "tracking_number")
    # Tickets about no shipment find no partner, so they needn't meet in one task.
    tied = asked.filter(F.isnotnull("shipment_id")).join(parcels, "shipment_id", "left")
    asked = tied.unionByName(asked.filter(F.isnull("shipment_id")), allowMissingColumns=True)

    # Most parcels raise no question, so their scans go first.  The others are dealt out by scan again: that
    # lets Spark split the join where one parcel has very many.
    events = events.join(tied.select("tracking_number"), "tracking_number", "left_semi").repartition("event_id")
    scans = clean_scans(events, "tracking_number", "event_ts", "received_at")
    asked = as_known_then(asked, scans, "tracking_number", "opened_at", "received_at",
                          F.struct("event_ts", "event_id", "status"), "scan")
    asked = as_known_then(asked, distinct_by_key(returns, "return_id", keep=["shipment_id", "requested_at"]),
                          "shipment_id", "opened_at", "requested_at", F.struct("requested_at", "return_id"), "request")
    asked = asked.select("ticket_id", F.col("scan.status").alias("status"), F.col("scan.event_ts").alias("status_at"),
                         F.col("request.return_id").alias("return_id"))
    decisions = approve_returns(returns, shipments, accounts).select("return_id", F.col("decision").alias("return_decision"))
    answered = asked.filter(F.isnotnull("return_id")).join(decisions, "return_id", "left")
    return answered.unionByName(asked.filter(F.isnull("return_id")), allowMissingColumns=True) \
        .select("ticket_id", "status", "status_at", "return_id", "return_decision")
