"""Parcels that nobody has scanned for too long.

Time is cut into periods as long as the silence that raises an alert.  Two scans of one period are
never that far apart, so only a period's last scan can begin a stall, and only the first scan
of the next one can end it.  A parcel's history thus shrinks to a few values per
period, all of them minima and maxima: repeated and late scans need no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.text import clean_label

SILENCE_HOURS = 72
FINAL_STATUSES = ("delivered", "returned_to_sender")


def _micros(hours: int) -> int:
    return hours * 3_600_000_000


def scan_periods(events: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """First scan, last scan and earliest final scan per parcel and period; also for streams."""
    at, status = F.unix_micros("event_ts"), clean_label("status")
    period = at - F.pmod(at, F.lit(_micros(silence_hours)))
    return events.groupBy("tracking_number", period.alias("period")).agg(
        F.min("event_ts").alias("first_at"),
        F.max(F.struct("event_ts", "event_id", status.alias("status"))).alias("last"),
        F.min(F.when(status.isin(*FINAL_STATUSES), F.col("event_ts"))).alias("final_at"))


def parcel_stalls(periods: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """All stalls of each parcel in one row, possibly none, whether due yet or not.

    ``stalls`` holds ``last_scan_at``, ``last_status``, ``resumed_at`` and ``due_at``, when the silence
    becomes an alert.  A parcel has at most one per period.
    """
    order = Window.partitionBy("tracking_number").orderBy("period")
    due = F.timestamp_micros(F.unix_micros("last.event_ts") + _micros(silence_hours))
    rows = periods.withColumn("resumed_at", F.lead("first_at").over(order)) \
        .withColumn("final_at", F.min("final_at").over(order)).withColumn("due_at", due)
    stalled = F.isnull("final_at") & (F.isnull("resumed_at") | (F.col("resumed_at") > F.col("due_at")))
    stall = F.struct(F.col("last.event_ts").alias("last_scan_at"), F.col("last.status").alias("last_status"), "resumed_at", "due_at")
    return rows.groupBy("tracking_number").agg(F.collect_list(F.when(stalled, stall)).alias("stalls"))


def due_alerts(stalls: DataFrame, now) -> DataFrame:
    """The stalls whose time has come at ``now``, one row each."""
    return stalls.select("tracking_number", F.explode("stalls").alias("s")).filter(F.col("s.due_at") <= F.lit(now)) \
        .select("tracking_number", "s.last_scan_at", "s.last_status", "s.resumed_at")
