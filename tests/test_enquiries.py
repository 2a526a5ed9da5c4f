"""Answers to tickets about parcels and returns, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from opsframe.operators import enquiries


def test_only_scans_of_parcels_asked_about_are_put_in_order(spark, monkeypatch):
    def at(day):
        return datetime(2025, 3, day)

    tickets = spark.createDataFrame(
        [(1, 10, at(5)), (1, 10, at(5)), (2, 10, at(9)), (3, None, at(9)), (4, 12, at(9)), (5, 99, at(9)), (6, 13, at(9)), (7, 10, None)],
        "ticket_id long, shipment_id long, opened_at timestamp")
    shipments = spark.createDataFrame(
        [(10, at(1), "old"), (10, at(2), "a"), (11, at(1), "b"), (12, at(1), None), (13, at(1), "c")],
        "shipment_id long, updated_at timestamp, tracking_number string") \
        .selectExpr("*", "1L client_id", "timestamp'2025-03-04' delivered_at")
    events = spark.createDataFrame(
        [(1, "a", " Picked_up ", at(3), at(3)), (1, "a", " Picked_up ", at(3), at(3)), (2, "a", "delivered", at(4), at(6)),
         (3, "a", None, at(8), at(8)), (4, "old", "lost", at(4), at(4)), (5, None, "lost", at(4), at(4)), (6, None, "lost", at(5), at(5)),
         *((k, "b", "in_transit", at(4), at(4)) for k in range(100, 140))],
        "event_id long, tracking_number string, status string, event_ts timestamp, received_at timestamp")
    returns = spark.createDataFrame([(7, 10, 1, at(8), 500), (8, 13, 1, at(20), 500)],
                                    "return_id long, shipment_id long, client_id long, requested_at timestamp, value_cents long")
    accounts = spark.createDataFrame([(1, 30, 900)], "client_id long, return_max_age_days int, return_max_value_cents long")

    ordered = []
    put_in_order = enquiries.as_known_then

    def noted(asks, facts, *args):
        ordered.append(facts)
        return put_in_order(asks, facts, *args)

    monkeypatch.setattr(enquiries, "as_known_then", noted)
    got = enquiries.ticket_parcel_answers(tickets, shipments, events, returns, accounts).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "picked_up", at(3), None, None), (2, "delivered", at(4), 7, "approve"),
        *((k, None, None, None, None) for k in (3, 4, 5, 6, 7))]
    assert sorted(r.event_id for r in ordered[0].collect()) == [1, 2]
