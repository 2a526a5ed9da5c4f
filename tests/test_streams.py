"""Streams fed in several micro-batches, with re-sent and late rows, must end
where the batch job over the whole table ends; a restart adds nothing.

Feeds arrive in the order of their arrival stamp (``received_at`` or
``recorded_at``) or the newest half first; rows late by event time and copies re-sent in a later
batch are both part of every feed below."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from compare import rows_of_spark
from opsframe.operators import reporting as R
from opsframe.operators import shipping as SH
from opsframe.functions.time import utc_hour
from opsframe.operators import tracking as TR
from opsframe.operators.stalls import due_alerts, parcel_stalls, scan_periods
from opsframe.operators.validate import latest_field_state
from opsframe.streaming import jobs as S
from opsframe.streaming.sinks import VersionedTable


def _same(a, b):
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b.select(*cols), cols)


def _feed(spark, src, name, root, part):
    """Append one part of a table to a folder-backed copy under ``root``."""
    part.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_tracking_status_over_batches_with_resent_and_late_scans(spark, sf001, scratch, newest_first):
    ev = spark.read.parquet(f"{sf001}/tracking_events.parquet")
    cut = ev.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = ev.filter(F.unix_micros("received_at") <= cut)
    late = ev.filter(F.unix_micros("received_at") > cut)
    if newest_first:
        early, late = late, early
    resent = early.filter(F.col("event_id") % 7 == 0)
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    _feed(spark, None, "tracking_events", root, early)
    first = S.latest_tracking_status_stream(spark, root, loc)
    assert first.count() > 0
    _feed(spark, None, "tracking_events", root, late.unionByName(resent))
    final = S.latest_tracking_status_stream(spark, root, loc)
    _same(final, TR.latest_tracking_status(ev))
    again = S.latest_tracking_status_stream(spark, root, loc)
    _same(again, TR.latest_tracking_status(ev))


def test_shipment_upsert_in_any_order_and_replayed(spark, sf001, scratch):
    sh = spark.read.parquet(f"{sf001}/shipments.parquet")
    cut = sh.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    newer = sh.filter(F.unix_micros("updated_at") > cut)
    older = sh.filter(F.unix_micros("updated_at") <= cut)
    _feed(spark, None, "shipments", root, newer)
    S.shipment_upsert_job(spark, root, loc)
    _feed(spark, None, "shipments", root, older)
    _feed(spark, None, "shipments", root, newer)
    out = S.shipment_upsert_job(spark, root, loc)
    _same(out, SH.current_shipments(sh))


@pytest.mark.parametrize("newest_first", [False, True])
def test_live_kpis_equal_the_report_after_corrections_in_any_order(spark, sf001, scratch, newest_first):
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    sh, re, ti = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("shipments", "returns", "tickets"))
    # Made-up corrections: another warehouse, week and cost for some shipments.
    later = sh.filter("shipment_id % 11 = 0").withColumn("updated_at", F.expr("updated_at + interval 400 days")) \
        .withColumn("origin_warehouse", F.when(F.col("origin_warehouse") == "LAX", "ZAZ").otherwise("LAX")) \
        .withColumn("created_at", F.expr("created_at - interval 9 days")).withColumn("cost_cents", F.lit(7).cast("long"))
    parts = [(sh.filter("shipment_id % 3 > 0"), re.filter("return_id % 2 = 0"), ti.filter("ticket_id % 2 = 0")),
             (sh.filter("shipment_id % 3 = 0").unionByName(later), re, ti)]
    for shipments, returns, tickets in parts[::-1] if newest_first else parts:
        _feed(spark, None, "shipments", root, shipments)
        _feed(spark, None, "returns", root, returns)
        _feed(spark, None, "tickets", root, tickets)
        S.live_executive_kpis_stream(spark, root, loc, max_files_per_trigger=3)
    want = R.executive_kpis(sh.unionByName(later), re, ti)
    _same(S.live_executive_kpis_stream(spark, root, loc), want)


def test_validation_stream_restart_emits_each_row_once(spark, sf001, scratch):
    loc = os.path.join(scratch, "loc")
    S.validate_application_stream(spark, sf001, loc)
    out = S.validate_application_stream(spark, sf001, loc)
    n = spark.read.parquet(f"{sf001}/applications.parquet").count()
    assert out.count() == n == out.select("application_id").distinct().count()


def test_field_state_stream_equals_batch(spark, sf001, scratch):
    loc = os.path.join(scratch, "loc")
    edits = spark.read.parquet(f"{sf001}/field_edits.parquet")
    _same(S.revalidate_field_edits_stream(spark, sf001, loc), latest_field_state(edits))


def test_scan_dedup_stream_keeps_each_scan_once(spark, sf001, scratch):
    ev = spark.read.parquet(f"{sf001}/tracking_events.parquet")
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    _feed(spark, None, "tracking_events", root, ev)
    S.scan_stream_dedup(spark, root, loc)
    _feed(spark, None, "tracking_events", root, ev.filter(F.col("event_id") % 3 == 0))
    out = S.scan_stream_dedup(spark, root, loc)
    _same(out, TR.route_late_scans(ev))


def test_state_log_compaction_reads_snapshot_and_later_batches(spark, scratch):
    from opsframe.streaming.sinks import KeyedStateLog
    schema = "k string, n long"
    log = KeyedStateLog(f"{scratch}/state", ["k"])

    def batch(rows, i):
        log.write_batch(spark.createDataFrame(rows, schema), i)

    def state():
        return {r.k: r.n for r in log.current(spark).collect()}

    batch([("a", 1), ("b", 2)], 0)
    batch([("a", 3)], 1)
    log.compact_if_behind(spark, 1, after=5)
    assert state() == {"a": 3, "b": 2}
    assert log.compact(spark) == 1
    batch([("b", 5), ("c", 7)], 2)
    batch([("b", 5), ("c", 7)], 2)  # a replayed batch rewrites its own folder
    assert state() == {"a": 3, "b": 5, "c": 7}
    # A folder covered by the snapshot is no longer read.
    batch([("a", 100), ("z", 0)], 0)
    assert state() == {"a": 3, "b": 5, "c": 7}
    log.compact_if_behind(spark, 2, after=1)
    assert log._snapshot(spark)[1] == 2 and state() == {"a": 3, "b": 5, "c": 7}


def _batches(ev, order):
    """Three uneven parts of the scans, with copies of earlier rows in the last one."""
    if order == "arrival":
        key = F.unix_micros("received_at")
    elif order == "newest first":
        key = -F.unix_micros("received_at")
    else:
        key = F.xxhash64("event_id")
    low, high = ev.agg(F.percentile_approx(key, [0.3, 0.8])).first()[0]
    parts = [ev.filter(key <= low), ev.filter((key > low) & (key <= high)), ev.filter(key > high)]
    return parts[:2] + [parts[2].unionByName(parts[0].filter(F.col("event_id") % 5 == 0))]


@pytest.mark.parametrize("order", ["arrival", "newest first", "mixed"])
def test_stall_alerts_follow_scans_in_any_order(spark, sf001, scratch, order):
    ev = spark.read.parquet(f"{sf001}/tracking_events.parquet")
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    seen, withdrawn, before = None, 0, set()
    for part in _batches(ev, order):
        _feed(spark, None, "tracking_events", root, part)
        alerts = S.stalled_parcels_stream(spark, root, loc)
        seen = part if seen is None else seen.unionByName(part)
        want = due_alerts(parcel_stalls(scan_periods(seen)), seen.agg(F.max("event_ts")).first()[0])
        _same(alerts, want)
        now = {(r.tracking_number, r.last_scan_at) for r in alerts.collect()}
        withdrawn, before = withdrawn + len(before - now), now
    assert withdrawn > 0 and before
    _same(S.stalled_parcels_stream(spark, root, loc), want)  # a restart without new scans


@pytest.mark.parametrize("parts", [1, 3])
def test_live_windows_lie_between_the_exact_rates_and_all_scans(spark, sf001, scratch, parts):
    ev = spark.read.parquet(f"{sf001}/tracking_events.parquet")
    root, loc = os.path.join(scratch, "in"), os.path.join(scratch, "loc")
    for part in _batches(ev, "arrival") if parts == 3 else [ev]:
        _feed(spark, None, "tracking_events", root, part)
        out = S.windowed_scan_rates_stream(spark, root, loc)
    got = {(r.carrier, r.window_start): r for r in out.collect()}
    assert len(got) == out.count() > 0
    newest = ev.agg(F.max("event_ts")).first()[0]
    everything = TR.clean_scans(ev).groupBy(F.lower(F.trim("carrier")).alias("carrier"), utc_hour("event_ts").alias("window_start")).agg(
        F.count("*").alias("scans"), F.count_if(F.col("status").isin(*TR.EXCEPTION_STATUSES)).alias("exceptions"))
    most = {(r.carrier, r.window_start): r for r in everything.collect()}
    least = {(r.carrier, r.window_start): r for r in TR.windowed_scan_rates(ev).collect()}
    final = {k for k in least if k[1] + timedelta(hours=25) <= newest}
    assert final <= set(got) <= {k for k in most if k[1] + timedelta(hours=25) <= newest}
    for k, r in got.items():
        assert (least[k].scans if k in least else 0) <= r.scans <= most[k].scans
        assert (least[k].exceptions if k in least else 0) <= r.exceptions <= most[k].exceptions
        assert abs(r.exception_pct - 100 * r.exceptions / r.scans) < 1e-9


@pytest.mark.parametrize("stop", ["rows", "maps"])
def test_upsert_survives_a_crash_at_any_write(spark, scratch, monkeypatch, stop):
    table = VersionedTable(f"{scratch}/t", "k", "v", buckets=4)
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int, x string")
    now = lambda: {r.k: r.x for r in table.current(spark).collect()}
    table.merge(rows(*((k, 1, "old") for k in range(100))), 0)
    change = rows((1, 2, "new"), (2, 0, "late"), (500, 1, "first"))
    whole = DataFrameWriter.parquet

    def crash(writer, path, *args, **kwargs):
        if f"/{stop}/" in path:
            if stop == "maps":
                raise RuntimeError("killed")
            whole(writer, path, *args, **kwargs)  # the rows are there, but nothing says so yet
            raise RuntimeError("killed")
        whole(writer, path, *args, **kwargs)

    before = now()
    monkeypatch.setattr(DataFrameWriter, "parquet", crash)
    with pytest.raises(RuntimeError, match="killed"):
        table.merge(change, 1)
    monkeypatch.setattr(DataFrameWriter, "parquet", whole)
    assert now() == before == dict.fromkeys(range(100), "old")
    for _ in range(2):  # the replay, and one more of a batch that was complete
        table.merge(change, 1)
        assert now() == before | {1: "new", 500: "first"}
    table.merge(change.limit(0), 2)
    assert now() == before | {1: "new", 500: "first"}
