"""Parcel scans from carrier feeds: status, journeys, rates and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.numbers import ratio_pct
from opsframe.functions.text import clean_label
from opsframe.functions.time import hours_between, utc_date, utc_hour, utc_week
from opsframe.operators.dedup import distinct_by_key
from opsframe.operators.percentiles import exact_percentile
from opsframe.session import checkpoint_root

EXCEPTION_STATUSES = ("exception", "returned_to_sender")


def clean_scans(events: DataFrame, *columns: str) -> DataFrame:
    """Distinct scans with a status, status trimmed and lower-cased.

    ``columns`` (with ``event_id`` and ``status``) are the ones kept;
    by default all of them.
    """
    keep = list(dict.fromkeys(["status", *columns])) if columns else events.columns
    return distinct_by_key(events, "event_id", keep=keep).filter(F.col("status").isNotNull()) \
        .withColumn("status", clean_label("status"))


def latest_status(scans: DataFrame) -> DataFrame:
    """Current status per parcel from cleaned, distinct scans.

    The latest scan is the greatest ``event_ts``, ties to the greater
    ``event_id``; ``n_scans`` counts the distinct scans.
    """
    return scans.groupBy("tracking_number").agg(
        F.max_by(F.struct("carrier", "status", "event_ts"), F.struct("event_ts", "event_id")).alias("s"),
        F.count(F.lit(1)).alias("n_scans"),
    ).select("tracking_number", F.col("s.carrier").alias("carrier"), F.col("s.status").alias("status"),
             F.col("s.event_ts").alias("event_ts"), "n_scans")


def latest_tracking_status(events: DataFrame) -> DataFrame:
    return latest_status(clean_scans(events, "tracking_number", "carrier", "event_ts"))


def parcel_journey_times(events: DataFrame) -> DataFrame:
    """Pickup, last-mile dispatch and delivery times per parcel, and the hours between.

    Earliest times are unaffected by repeated scans, so no deduplication
    shuffle is needed: one aggregate keyed by tracking number.
    """
    s = events.filter(F.col("status").isNotNull()).select(
        "tracking_number", clean_label("status").alias("status"), "event_ts")

    def first(st):
        return F.min(F.when(F.col("status") == st, F.col("event_ts")))

    agg = s.groupBy("tracking_number").agg(
        first("picked_up").alias("picked"), first("out_for_delivery").alias("out"),
        first("delivered").alias("delivered"))
    return agg.filter(F.col("picked").isNotNull()).select(
        "tracking_number", "picked", "out", "delivered",
        hours_between("out", "picked").alias("hours_to_out"),
        hours_between("delivered", "picked").alias("hours_to_deliver"))


def approx_daily_parcels(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct parcels per carrier and UTC day (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so memory does not grow
    with the number of parcels; ``rsd`` is the relative standard deviation.
    """
    return events.select(clean_label("carrier").alias("carrier"), utc_date("event_ts").alias("day"),
                         "tracking_number").groupBy("carrier", "day").agg(
        F.approx_count_distinct("tracking_number", rsd).alias("parcels"))


def route_late_scans(events: DataFrame, max_delay_hours: int = 72) -> DataFrame:
    """Distinct scans with ``routed`` = late when received too long after the scan."""
    d = distinct_by_key(events, "event_id")
    late = (F.unix_micros("received_at") - F.unix_micros("event_ts")) > F.lit(max_delay_hours * 3_600_000_000)
    return d.withColumn("routed", F.when(late, F.lit("late")).otherwise(F.lit("accepted")))


def arrival_watermark_filter(scans: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Drop scans older than ``delay`` behind the newest scan received so far.

    Scans are taken in ``received_at`` order; a scan is dropped when its
    ``event_ts`` is more than ``delay_hours`` before the greatest
    ``event_ts`` among scans received up to and including its arrival time.
    The running maximum is computed without sorting all scans in one task:
    the greatest ``event_ts`` per arrival minute is a small table (bounded
    by the covered time span, not by the data), whose running maximum gives
    the prefix before each minute; within a minute a window partitioned by
    that minute finishes the running maximum.
    """
    minute = F.floor(F.unix_micros("received_at") / F.lit(60_000_000))
    s = scans.withColumn("__m", minute)
    per_minute = s.groupBy("__m").agg(F.max("event_ts").alias("__mmax"))
    prior = per_minute.withColumn(
        "__before", F.max("__mmax").over(Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("__m").orderBy("received_at") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.join(prior.select("__m", "__before"), "__m") \
        .withColumn("__seen", F.greatest(F.max("event_ts").over(within), F.col("__before")))
    keep = F.unix_micros("event_ts") >= F.unix_micros("__seen") - F.lit(delay_hours * 3_600_000_000)
    return s.filter(keep).drop("__m", "__before", "__seen")


def windowed_scan_rates(events: DataFrame, delay_hours: int = 24) -> DataFrame:
    """Hourly scans and exception rate per carrier, after dropping too-late scans."""
    scans = clean_scans(events, "carrier", "event_ts", "received_at").withColumn("carrier", clean_label("carrier"))
    kept = arrival_watermark_filter(scans, delay_hours)
    return kept.groupBy("carrier", utc_hour("event_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.count_if(F.col("status").isin(*EXCEPTION_STATUSES)).alias("exceptions"),
    ).withColumn("exception_pct", ratio_pct("exceptions", "scans"))


def hub_dwell_times(events: DataFrame) -> DataFrame:
    """Hours that parcels wait at each hub until their next scan, per hub and week: mean and 90th percentile.

    A parcel stops once per hub and time, however often it is scanned then, and the next scan at a later time,
    anywhere, ends all stops of that time.  Stops without a later scan are left out.
    """
    hub = F.upper(F.trim("location"))
    stops = events.select("tracking_number", F.when(hub != "", hub).alias("hub"), "event_ts").distinct()
    at = F.unix_micros("event_ts")
    later = Window.partitionBy("tracking_number").orderBy(at).rangeBetween(1, Window.unboundedFollowing)
    checkpoint_root(events.sparkSession)
    waits = stops.withColumn("wait", F.min(at).over(later) - at).filter(F.isnotnull("hub") & F.isnotnull("wait")) \
        .select("hub", utc_week("event_ts").alias("week"), "wait").checkpoint()
    hour = 3_600_000_000
    means = waits.groupBy("hub", "week").agg(F.count(F.lit(1)).alias("waits"), (F.avg("wait") / hour).alias("mean_hours"))
    highest = exact_percentile(waits, ["hub", "week"], F.col("wait"), 90, "p90")
    return means.join(highest, ["hub", "week"]).select("hub", "week", "waits", "mean_hours", (F.col("p90") / hour).alias("p90_hours"))
