"""Structured Streaming jobs: live validation, status, stock, scans and upserts.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under the shared work area and writes restart-safe outputs, so
a stopped or failed run resumes without losing or repeating rows.  The
``*_stream`` functions process all available input and return the stored
result; the building blocks take explicit locations for long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.numbers import ratio_pct
from opsframe.functions.text import clean_label, normalize_code
from opsframe.functions.time import utc_date, utc_hour
from opsframe.operators.reporting import KPI_SUMS, contributions, kpi_table, live_facts
from opsframe.operators.rules import application_rules
from opsframe.operators.stalls import SILENCE_HOURS, due_alerts, parcel_stalls, scan_periods
from opsframe.operators.tracking import EXCEPTION_STATUSES
from opsframe.operators.validate import code_for_edit, validate_table
from opsframe.streaming.sinks import (
    KeyedStateLog,
    VersionedTable,
    run_until_caught_up,
    stream_location,
    stream_table,
)

# Applications ------------------------------------------------------------

def validate_application_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Append one verdict per submission as submissions arrive.

    Validation is a stateless projection, so each row is emitted once in
    the micro-batch that reads it; the file sink and checkpoint together
    make a restart neither lose nor repeat rows.
    """
    loc = location or stream_location(spark, "application_verdicts", root)
    src = stream_table(spark, root, "applications")
    verdicts = validate_table(src, application_rules()).select("application_id", "n_errors", "is_valid")
    writer = verdicts.writeStream.format("parquet").outputMode("append").option("path", f"{loc}/out")
    run_until_caught_up(writer, f"{loc}/checkpoint")
    return spark.read.parquet(f"{loc}/out")


def revalidate_field_edits_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Current error state per edited field, maintained from the edit stream.

    A streaming aggregate keeps the latest edit per (application, field) in
    the state store; each micro-batch's changed keys go to a keyed log and
    the rule runs on the current value when the state is read.
    """
    loc = location or stream_location(spark, "field_state", root)
    log = KeyedStateLog(f"{loc}/state", ["application_id", "field"])
    edits = stream_table(spark, root, "field_edits")
    latest = edits.groupBy("application_id", "field").agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("w"))
    writer = latest.writeStream.outputMode("update").foreachBatch(log.write_batch)
    log.compact_if_behind(spark, run_until_caught_up(writer, f"{loc}/checkpoint"))
    cur = log.current(spark)
    rules = application_rules(as_of=utc_date(F.col("w.ts")))
    return cur.select("application_id", "field", F.col("w.value").alias("value"),
                      code_for_edit(F.col("field"), F.col("w.value"), rules).alias("code"))


# Tracking ----------------------------------------------------------------

def _distinct_scans_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every scan once, however late it or its copies arrive.

    No watermark, since it would drop late scans: the ids seen so far stay in the
    state store, which keeps them on disk.
    """
    return stream_table(spark, root, "tracking_events").dropDuplicates(["event_id"])


def latest_tracking_status_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Current status per parcel, updated per micro-batch from the scan stream.

    Re-sent scans are dropped by event id, so counts stay exact across
    batches and restarts; late scans still update their parcel.
    """
    loc = location or stream_location(spark, "tracking_status", root)
    log = KeyedStateLog(f"{loc}/state", ["tracking_number"])
    scans = _distinct_scans_stream(spark, root).filter(F.col("status").isNotNull()) \
        .withColumn("status", clean_label("status"))
    status = scans.groupBy("tracking_number").agg(
        F.max_by(F.struct("carrier", "status", "event_ts"), F.struct("event_ts", "event_id")).alias("s"),
        F.count(F.lit(1)).alias("n_scans"))
    writer = status.writeStream.outputMode("update").foreachBatch(log.write_batch)
    log.compact_if_behind(spark, run_until_caught_up(writer, f"{loc}/checkpoint"))
    return log.current(spark).select(
        "tracking_number", F.col("s.carrier").alias("carrier"), F.col("s.status").alias("status"),
        F.col("s.event_ts").alias("event_ts"), "n_scans")


def windowed_scan_rates_stream(spark: SparkSession, root: str, location: str | None = None,
                               delay_hours: int = 24) -> DataFrame:
    """Hourly scans and exception rate per carrier, each window appended once when final.

    A window is final when the newest scan is ``delay_hours`` past its end.  Lateness follows
    the window's end, not the scan's own time: every scan of a window that is still open
    counts, however old it is.  The end runs at most an hour ahead of the newest scan, hence
    the hour more in the watermark.
    """
    loc = location or stream_location(spark, "scan_rates", root)
    src = stream_table(spark, root, "tracking_events").filter(F.col("status").isNotNull())
    scans = src.select(
        "event_id", clean_label("carrier").alias("carrier"), clean_label("status").alias("status"),
        (utc_hour("event_ts") + F.expr("interval 1 hour")).alias("window_end")) \
        .withWatermark("window_end", f"{delay_hours + 1} hours").dropDuplicates(["event_id", "window_end"])
    agg = scans.groupBy("window_end", "carrier").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count_if(F.col("status").isin(*EXCEPTION_STATUSES)).alias("exceptions"))
    out = agg.select("carrier", (F.col("window_end") - F.expr("interval 1 hour")).alias("window_start"), "scans", "exceptions",
                     ratio_pct("exceptions", "scans").alias("exception_pct"))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", f"{loc}/out")
    run_until_caught_up(writer, f"{loc}/checkpoint")
    return spark.read.schema(out.schema).parquet(f"{loc}/out")


def stalled_parcels_stream(spark: SparkSession, root: str, location: str | None = None,
                           silence_hours: int = SILENCE_HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on parcels without a scan for ``silence_hours``, kept up to date while scans arrive.

    The state store holds a few values per parcel and period.  Each micro-batch works out the stalls of the
    parcels it touches anew and replaces their row, so an alert that a late scan disproves is gone.  A stall
    is stored with the time at which it is due; it shows as soon as the newest scan of any parcel is past that.
    """
    loc = location or stream_location(spark, "stalled_parcels", root)
    periods = KeyedStateLog(f"{loc}/periods", ["tracking_number", "period"])
    alerts = KeyedStateLog(f"{loc}/alerts", ["tracking_number"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        periods.write_batch(batch, batch_id)
        touched = periods.batch(session, batch_id).select("tracking_number").distinct()
        alerts.write_batch(parcel_stalls(periods.current(session, touched), silence_hours), batch_id)

    state = scan_periods(stream_table(spark, root, "tracking_events", max_files_per_trigger), silence_hours)
    last = run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(refresh), f"{loc}/checkpoint")
    periods.compact_if_behind(spark, last)
    alerts.compact_if_behind(spark, last)
    return due_alerts(alerts.current(spark), periods.greatest(spark, "last.event_ts"))


def scan_stream_dedup(spark: SparkSession, root: str, location: str | None = None,
                      max_delay_hours: int = 72) -> DataFrame:
    """Split the scan stream into clean and late scans, each scan once.

    Each micro-batch writes its accepted scans to ``clean`` and its late
    scans to ``late`` under a folder named by the batch id, rewritten on
    replay, so a restart never stores a scan twice.
    """
    loc = location or stream_location(spark, "scan_dedup", root)
    scans = _distinct_scans_stream(spark, root)
    cols = ["event_id", "tracking_number", "carrier", "status", "event_ts", "received_at", "location"]
    late = (F.unix_micros("received_at") - F.unix_micros("event_ts")) > F.lit(max_delay_hours * 3_600_000_000)

    def route(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*cols, late.alias("__late")).persist()
        b.filter(~F.col("__late")).drop("__late").write.mode("overwrite") \
            .parquet(f"{loc}/clean/batch_id={batch_id}")
        b.filter(F.col("__late")).drop("__late").write.mode("overwrite") \
            .parquet(f"{loc}/late/batch_id={batch_id}")
        b.unpersist()

    run_until_caught_up(scans.writeStream.foreachBatch(route), f"{loc}/checkpoint")
    clean = spark.read.parquet(f"{loc}/clean").select(*cols).withColumn("routed", F.lit("accepted"))
    late_rows = spark.read.parquet(f"{loc}/late").select(*cols).withColumn("routed", F.lit("late"))
    return clean.unionByName(late_rows)


# Inventory ---------------------------------------------------------------

def live_inventory_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Running stock per normalised code and warehouse from the movement stream.

    Repeated movements are dropped by (warehouse, move_id); sums and maxima
    do not depend on arrival order, so late movements change nothing but
    their own contribution.
    """
    loc = location or stream_location(spark, "live_inventory", root)
    log = KeyedStateLog(f"{loc}/state", ["warehouse", "sku_code"])
    moves = stream_table(spark, root, "stock_moves").dropDuplicates(["warehouse", "move_id"])
    stock = moves.groupBy("warehouse", normalize_code("sku_code").alias("sku_code")).agg(
        F.sum("quantity").alias("on_hand"), F.max("moved_at").alias("last_moved_at"))
    writer = stock.writeStream.outputMode("update").foreachBatch(log.write_batch)
    log.compact_if_behind(spark, run_until_caught_up(writer, f"{loc}/checkpoint"))
    return log.current(spark).select(
        "warehouse", "sku_code", F.coalesce("on_hand", F.lit(0)).cast("long").alias("on_hand"),
        "last_moved_at")


# Shipments ---------------------------------------------------------------

def shipment_upsert_job(spark: SparkSession, root: str, location: str | None = None,
                        buckets: int = 64) -> DataFrame:
    """Merge the shipment change feed into a current-shipments table and return it.

    The latest ``updated_at`` wins.  Replaying a batch after a crash, at whatever point it
    happened, gives the same table.
    """
    loc = location or stream_location(spark, "current_shipments", root)
    table = VersionedTable(f"{loc}/table", "shipment_id", "updated_at", buckets)
    feed = stream_table(spark, root, "shipments")
    run_until_caught_up(feed.writeStream.foreachBatch(table.merge), f"{loc}/checkpoint")
    current = table.current(spark)
    return spark.createDataFrame([], feed.schema) if current is None else current.select(*feed.columns)


# Reports -----------------------------------------------------------------

def live_executive_kpis_stream(spark: SparkSession, root: str, location: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly KPIs per country, kept current while shipments, corrections, returns and tickets arrive.

    The state store holds each shipment's newest register entry and its returns and ratings per week.
    A micro-batch takes back what the shipments it touches had added to the totals and adds what they
    add now, so a correction also moves returns and ratings to another country, and only the weeks
    concerned are written.  A replayed batch starts from the totals that it found the first time.
    """
    loc = location or stream_location(spark, "executive_kpis", root)
    facts = KeyedStateLog(f"{loc}/facts", ["shipment_id", "week"])
    totals = KeyedStateLog(f"{loc}/totals", ["week", "country"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        facts.write_batch(batch, batch_id)
        touched = facts.batch(session, batch_id).select("shipment_id").distinct()
        old = contributions(facts.current(session, touched, before=batch_id))
        new = contributions(facts.current(session, touched))
        change = new.unionByName(old.select("week", "country", *((-F.col(c)).alias(c) for c in KPI_SUMS))) \
            .groupBy("week", "country").agg(*(F.sum(c).alias(c) for c in KPI_SUMS))
        change = change.filter(" or ".join(f"{c} != 0" for c in KPI_SUMS)).checkpoint()
        if batch_id:  # the first one finds no totals
            change = change.unionByName(totals.current(session, change.select("week").distinct(), before=batch_id))
        totals.write_batch(change.groupBy("week", "country").agg(*(F.sum(c).alias(c) for c in KPI_SUMS)), batch_id)

    shipments, returns, tickets = (stream_table(spark, root, t, max_files_per_trigger) for t in ("shipments", "returns", "tickets"))
    state = live_facts(shipments, returns.dropDuplicates(["return_id"]), tickets.dropDuplicates(["ticket_id"]))
    last = run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(refresh), f"{loc}/checkpoint")
    facts.compact_if_behind(spark, last)
    totals.compact_if_behind(spark, last)
    return kpi_table(totals.current(spark))
