"""Shipment KPIs: carriers, costs, volumes, deliveries and returns.

All functions take the raw shipment change feed and reduce it to the
current version of each shipment first (one aggregate keyed by
``shipment_id``), then aggregate by the report's keys.  A client sending
a large share of shipments only makes one group large; partial
aggregation folds it inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.numbers import ratio_pct
from opsframe.functions.text import clean_country, clean_label
from opsframe.functions.time import hours_between, utc_date, utc_month
from opsframe.operators import metrics as K
from opsframe.operators.dedup import distinct_by_key, latest_version
from opsframe.operators.joins import bounded_broadcast


def current_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    """Latest version (greatest ``updated_at``) of each shipment.

    Pass the ``columns`` a report needs: the version pick carries them
    through one aggregate, so naming them keeps the scan to those columns.
    """
    if columns:
        keep = ["shipment_id", "updated_at"] + [c for c in columns if c not in ("shipment_id", "updated_at")]
        shipments = shipments.select(*keep)
    return latest_version(shipments, "shipment_id", "updated_at")


def _delivered_day():
    return utc_date("delivered_at")


def incident_rate(shipments: DataFrame) -> DataFrame:
    """Shipments with an incident per carrier and month shipped."""
    cur = current_shipments(shipments, "carrier", "shipped_at", "incident") \
        .filter(F.col("shipped_at").isNotNull())
    return cur.select(clean_label("carrier").alias("carrier"), utc_month("shipped_at").alias("month"),
                      "incident").groupBy("carrier", "month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("incident").alias("incidents"),
    ).withColumn("rate_pct", ratio_pct("incidents", "shipments"))


def average_shipping_cost(shipments: DataFrame) -> DataFrame:
    """Mean cost per shipment by client and origin, skipping or zero-filling gaps."""
    cur = current_shipments(shipments, "client_id", "origin_warehouse", "cost_cents")
    return cur.groupBy("client_id", "origin_warehouse").agg(
        F.count("cost_cents").alias("n_costed"),
        F.sum("cost_cents").alias("total_cents"),
        F.count(F.lit(1)).alias("__all"),
    ).select(
        "client_id", "origin_warehouse", "n_costed", "total_cents",
        F.try_divide(F.col("total_cents").cast("double"), F.col("n_costed").cast("double")).alias("avg_cents"),
        F.try_divide(F.coalesce("total_cents", F.lit(0)).cast("double"),
                     F.col("__all").cast("double")).alias("avg_cents_zero_fill"),
    )


def volume_trend(shipments: DataFrame) -> DataFrame:
    """Week-over-week and month-over-month volume per origin warehouse."""
    cur = current_shipments(shipments, "origin_warehouse", "created_at").select("origin_warehouse", "created_at")
    return K.trend(cur, "created_at", ["origin_warehouse"], "week").unionByName(
        K.trend(cur, "created_at", ["origin_warehouse"], "month"))


def on_time_delivery(shipments: DataFrame) -> DataFrame:
    """Delivered shipments on or before the promised day, by carrier and country."""
    cur = current_shipments(shipments, "carrier", "dest_country", "delivered_at", "promised_date")
    rows = cur.select(clean_label("carrier").alias("carrier"),
                      clean_country("dest_country").alias("dest_country"),
                      _delivered_day().alias("d"), F.col("promised_date").alias("p"))
    return K.on_time_delivery(rows, "d", "p", ["carrier", "dest_country"])


def daily_dispatches(shipments: DataFrame) -> DataFrame:
    """Distinct shipments dispatched per origin warehouse and UTC day."""
    rows = shipments.filter(F.col("shipped_at").isNotNull()).select(
        "origin_warehouse", utc_date("shipped_at").alias("day"), "shipment_id")
    return K.covers_served(rows, "shipment_id", "origin_warehouse", "day", "shipments")


def carrier_scorecard(shipments: DataFrame) -> DataFrame:
    """Volume, on-time rate, incident rate and cost per kg for each carrier."""
    cur = current_shipments(shipments, "carrier", "shipped_at", "delivered_at", "promised_date", "incident",
                            "cost_cents", "weight_kg").filter(
        F.col("shipped_at").isNotNull() & F.col("carrier").isNotNull())
    d, p = _delivered_day(), F.col("promised_date")
    delivered = d.isNotNull() & p.isNotNull()
    costed = F.col("cost_cents").isNotNull() & F.col("weight_kg").isNotNull() & (F.col("weight_kg") > 0)
    agg = cur.groupBy(clean_label("carrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("__delivered"),
        F.count_if(delivered & (d <= p)).alias("__on_time"),
        F.count("incident").alias("__incidents"),
        F.sum(F.when(costed, F.col("cost_cents"))).alias("__cost"),
        F.sum(F.when(costed, F.col("weight_kg"))).alias("__kg"),
    )
    return agg.select(
        "carrier", "shipments",
        ratio_pct("__on_time", "__delivered").alias("on_time_pct"),
        ratio_pct("__incidents", "shipments").alias("incident_pct"),
        F.try_divide(F.col("__cost").cast("double"), F.col("__kg")).alias("cost_per_kg"),
    )


def select_carrier(shipments: DataFrame, rates: DataFrame) -> DataFrame:
    """Cheapest fitting tariff line per shipment; NULLs when none fits.

    A line fits on destination, service level, weight band ``[min, max)``
    and validity on the UTC creation day.  Price is ``base + per_kg *
    weight``; ties go to fewer days, then the smaller rate id.  The tariff
    is a reference table and is broadcast after a row-count check; the
    match is an equi-join on (country, service level) with the band and
    date tests as a join condition, then one ``min_by`` per shipment.
    """
    cur = current_shipments(shipments, "dest_country", "service_level", "weight_kg", "created_at").select(
        "shipment_id", clean_country("dest_country").alias("dest"), "service_level",
        "weight_kg", utc_date("created_at").alias("created_day"))
    r = bounded_broadcast(rates.select(
        "rate_id", "carrier", F.col("country").alias("r_country"),
        F.col("service_level").alias("r_level"), "min_kg", "max_kg", "days", "cents_per_kg",
        "base_cents", "valid_from", "valid_to"))
    cond = ((cur.dest == r.r_country) & (cur.service_level == r.r_level)
            & (r.min_kg <= cur.weight_kg)
            & (r.max_kg.isNull() | (cur.weight_kg < r.max_kg))
            & (r.valid_from <= cur.created_day)
            & (r.valid_to.isNull() | (cur.created_day <= r.valid_to)))
    m = cur.join(r, cond, "left").withColumn(
        "price_cents", F.col("base_cents") + F.col("cents_per_kg") * F.col("weight_kg"))
    choice = F.min_by(
        F.struct("rate_id", "carrier", "days", "price_cents"),
        F.when(F.col("rate_id").isNotNull(), F.struct("price_cents", "days", "rate_id")))
    return m.groupBy("shipment_id").agg(choice.alias("c")).select(
        "shipment_id", F.col("c.rate_id").alias("rate_id"), F.col("c.carrier").alias("carrier"),
        F.col("c.days").alias("days"), F.col("c.price_cents").cast("double").alias("price_cents"))


def return_rates(shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of delivered shipments with at least one return, by client and country."""
    cur = current_shipments(shipments, "client_id", "dest_country", "delivered_at") \
        .filter(F.col("delivered_at").isNotNull()).select(
        "shipment_id", "client_id", clean_country("dest_country").alias("dest_country"))
    returned = returns.select("shipment_id").distinct().withColumn("__r", F.lit(True))
    return cur.join(returned, "shipment_id", "left").groupBy("client_id", "dest_country").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count("__r").alias("returned"),
    ).withColumn("return_pct", ratio_pct("returned", "delivered"))


def transit_time_percentiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of delivery hours per carrier and country.

    ``percentile_approx`` keeps a bounded summary per group and task, so a
    large carrier never gathers its rows in one place; its rank error is
    at most ``n / accuracy``.
    """
    cur = current_shipments(shipments, "carrier", "dest_country", "shipped_at", "delivered_at").filter(
        F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
    rows = cur.select(clean_label("carrier").alias("carrier"),
                      clean_country("dest_country").alias("dest_country"),
                      hours_between("delivered_at", "shipped_at").alias("hours"))
    return rows.groupBy("carrier", "dest_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", [0.5, 0.95], accuracy).alias("__p"),
    ).select("carrier", "dest_country", "n", F.col("__p")[0].alias("p50_hours"),
             F.col("__p")[1].alias("p95_hours"))


def lane_performance(shipments: DataFrame, prefix_len: int = 2, accuracy: int = 10_000) -> DataFrame:
    """Delivery performance per lane, to route parcels by lane.

    A lane is (carrier, origin warehouse, destination country, first
    ``prefix_len`` characters of the destination postcode with white space
    removed, upper case; NULL when the postcode is missing).  Over current
    shipped versions with a carrier: ``shipments``; ``delivered`` (delivery
    day and promised day known); ``on_time_pct`` among those; incident
    rate; and median and 90th-percentile hours from shipping to delivery.
    Every measure is a partial aggregate (percentiles through a bounded
    summary per group and task), so a lane holding a large share of
    shipments stays one small group per task before the shuffle.
    """
    cur = current_shipments(shipments, "carrier", "origin_warehouse", "dest_country", "dest_postcode",
                            "shipped_at", "delivered_at", "promised_date", "incident").filter(
        F.col("shipped_at").isNotNull() & F.col("carrier").isNotNull())
    code = F.upper(F.regexp_replace("dest_postcode", r"\s+", ""))
    prefix = F.when(F.length(code) > 0, F.substring(code, 1, prefix_len))
    d, p = _delivered_day(), F.col("promised_date")
    delivered = d.isNotNull() & p.isNotNull()
    hours = F.when(F.col("delivered_at").isNotNull(), hours_between("delivered_at", "shipped_at"))
    agg = cur.groupBy(
        clean_label("carrier").alias("carrier"), F.col("origin_warehouse"),
        clean_country("dest_country").alias("dest_country"), prefix.alias("postcode_prefix"),
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & (d <= p)).alias("__on_time"),
        F.count("incident").alias("__incidents"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("__p"),
    )
    return agg.select(
        "carrier", "origin_warehouse", "dest_country", "postcode_prefix", "shipments", "delivered",
        ratio_pct("__on_time", "delivered").alias("on_time_pct"),
        ratio_pct("__incidents", "shipments").alias("incident_pct"),
        F.col("__p")[0].alias("p50_hours"), F.col("__p")[1].alias("p90_hours"),
    )


def late_flags(shipments: DataFrame) -> DataFrame:
    """Current shipments with a ``late`` label where the outcome is known."""
    cur = current_shipments(shipments, "carrier", "service_level", "origin_warehouse", "dest_country",
                            "created_at", "weight_kg", "promised_date", "delivered_at")
    return cur.withColumn(
        "late", F.when(F.col("delivered_at").isNotNull() & F.col("promised_date").isNotNull(),
                       _delivered_day() > F.col("promised_date")))


def delivery_conflicts(shipments: DataFrame, scans: DataFrame) -> DataFrame:
    """Shipments whose delivery in the register contradicts the carriers' scans.

    ``not_registered``: scanned as delivered only; ``not_scanned``: registered only; ``other_day``:
    both, on different UTC days.  The first delivery scan of the tracking number counts.
    """
    cur = current_shipments(shipments, "tracking_number", "delivered_at").filter("tracking_number is not null")
    delivered = scans.filter(clean_label("status") == "delivered").groupBy("tracking_number").agg(F.min("event_ts").alias("scanned_at"))
    conflict = F.when(F.isnull("delivered_at") & F.isnotnull("scanned_at"), "not_registered") \
        .when(F.isnotnull("delivered_at") & F.isnull("scanned_at"), "not_scanned") \
        .when(utc_date("delivered_at") != utc_date("scanned_at"), "other_day")
    return cur.join(delivered, "tracking_number", "left").withColumn("conflict", conflict).filter("conflict is not null").select(
        "shipment_id", "tracking_number", "conflict", F.col("delivered_at").alias("registered_at"), "scanned_at")


def warehouse_backlog(shipments: DataFrame, handling: DataFrame) -> DataFrame:
    """Orders received, dispatched and still waiting at the end of each UTC day, per warehouse.

    Each shipment adds to the counts on the day it arrives and is taken back on the day it is picked or
    leaves, so only a row per warehouse and day is left before running totals are made.  The oldest
    waiting order of a day is the oldest of all that leave later, unless that one arrives later, too.
    """
    picks = distinct_by_key(handling, ["shipment_id", "updated_at"], keep=["picked_at"])
    cur = current_shipments(shipments, "origin_warehouse", "created_at", "shipped_at").join(picks, ["shipment_id", "updated_at"], "left")
    never = F.lit("9999-12-31").cast("date")
    come, leave = utc_date("created_at"), F.coalesce(utc_date("shipped_at"), never)
    picked = F.least(leave, F.coalesce(utc_date("picked_at"), never))
    counts = ("received", "dispatched", "open", "to_pick")

    def change(day, **values):
        return F.struct(day.alias("day"), *(values.get(c, F.lit(0)).cast("long").alias(c) for c in counts),
                        values.get("oldest", F.lit(None)).cast("timestamp").alias("oldest"))

    changes = F.array(
        change(come, received=F.lit(1), open=F.when(leave > come, 1).otherwise(0), to_pick=F.when(picked > come, 1).otherwise(0)),
        change(leave, dispatched=F.lit(1), open=F.when(leave > come, -1).otherwise(0), oldest=F.col("created_at")),
        change(picked, to_pick=F.when(picked > come, -1).otherwise(0)))
    daily = cur.select("origin_warehouse", F.inline(changes)).groupBy("origin_warehouse", "day").agg(
        *(F.sum(c).alias(c) for c in counts), F.min("oldest").alias("oldest"))
    span = cur.groupBy("origin_warehouse").agg(
        F.min(come).alias("first"), F.greatest(F.max(come), F.max(utc_date("shipped_at"))).alias("last"))
    grid = span.select("origin_warehouse", F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("shown"))
    days = grid.unionByName(daily, allowMissingColumns=True).groupBy("origin_warehouse", "day").agg(
        F.max("shown").alias("shown"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.min("oldest").alias("oldest"))
    by_day = Window.partitionBy("origin_warehouse").orderBy("day")
    upto, after = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select("origin_warehouse", "day", "shown", "received", "dispatched", F.sum("open").over(upto).alias("open"),
                       F.sum("to_pick").over(upto).alias("to_pick"), F.min("oldest").over(after).alias("oldest"))
    end = F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86_400)
    return days.filter("shown").select(
        "origin_warehouse", "day", "received", "dispatched", "to_pick", (F.col("open") - F.col("to_pick")).alias("to_dispatch"),
        F.when(F.col("open") > 0, hours_between(end, "oldest")).alias("oldest_hours"))
