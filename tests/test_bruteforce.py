"""Jobs without SQL semantics, checked against plain Python brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsframe.operators.dedup import collapse_resends
from opsframe.plans import applications as A
from opsframe.plans import logistics as L


def _pandas(spark, path, name, cols=None):
    df = spark.read.parquet(f"{path}/{name}.parquet")
    return (df.select(*cols) if cols else df).toPandas()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_emails_against_all_pairs(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pdf = _pandas(spark, sf001, "order_emails", ["email_id", "client_id", "body"]).drop_duplicates("email_id")
    ws = re.compile(r"\s+")
    sets = {}
    for r in pdf.itertuples():
        t = ws.sub(" ", r.body.lower())
        sets[r.email_id] = {t[i:i + 5] for i in range(len(t) - 4)}
    by_client = defaultdict(list)
    for r in pdf.itertuples():
        if r.client_id is not None and not (isinstance(r.client_id, float) and math.isnan(r.client_id)):
            by_client[int(r.client_id)].append(r.email_id)
    truth = {}
    for ids in by_client.values():
        ids = sorted(ids)
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                sa, sb = sets[a], sets[b]
                if sa or sb:
                    truth[(a, b)] = len(sa & sb) / len(sa | sb)
    got = {(r.email_a, r.email_b): r.similarity for r in L.email_near_duplicates(spark, sf001).collect()}
    must = {p for p, s in truth.items() if s >= 0.9}
    assert must <= set(got)
    for p, s in got.items():
        assert truth[p] >= 0.7
        assert abs(truth[p] - s) <= 0.05


def test_knowledge_search_against_numpy(spark, sf001):
    pdf = _pandas(spark, sf001, "embeddings", ["vec_id", "embedding"])
    pdf = pdf[pdf.embedding.notna()]
    ids = pdf.vec_id.to_numpy()
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf.embedding])
    norms = np.linalg.norm(mat, axis=1)
    keep = norms > 0
    ids, mat = ids[keep], mat[keep] / norms[keep, None]
    want = []
    for qi in np.nonzero(ids % 100 == 0)[0]:
        sims = mat @ mat[qi]
        order = sorted((j for j in range(len(ids)) if ids[j] != ids[qi]), key=lambda j: (-sims[j], ids[j]))[:5]
        want += [(int(ids[qi]), k + 1, int(ids[j])) for k, j in enumerate(order)]
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in L.knowledge_search(spark, sf001).collect())
    assert got == sorted(want)


def _brute_top_k(rows, query_ids, k):
    vecs = {}
    for i, v in rows:
        if v is None or any(x is None or x != x for x in v):
            continue
        a = np.asarray(v, dtype=np.float64)
        n = np.linalg.norm(a)
        if n > 0:
            vecs[i] = a / n
    want = []
    for q in query_ids:
        if q not in vecs:
            continue
        cands = [(-float(vecs[q] @ vecs[j]), j) for j in vecs if j != q and len(vecs[j]) == len(vecs[q])]
        want += [(q, r + 1, j) for r, (_, j) in enumerate(sorted(cands)[:k])]
    return sorted(want)


def test_top_k_search_in_many_blocks_with_odd_vectors(spark, scratch):
    from opsframe.operators.search import cosine_top_k
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(1, 121)]
    # Made-up odd vectors: exact copies (tied similarity), a zero vector, a
    # NULL vector, a NULL element, a NaN element, and another dimension.
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, [0.0] * 4), (203, None),
             (204, [1.0, None, 0.0, 0.0]), (205, [1.0, float("nan"), 0.0, 0.0]),
             (206, [1.0, 2.0]), (207, [2.0, 4.0]), (208, [-1.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = df.filter((F.col("vec_id") % 3 == 0) | (F.col("vec_id") >= 200))
    query_ids = [i for i, _ in rows if i % 3 == 0 or i >= 200]
    got = cosine_top_k(queries, df, k=5, block_bytes=256, out_dir=f"{scratch}/top_k")
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got.collect()) == _brute_top_k(rows, query_ids, 5)
    assert len(os.listdir(f"{scratch}/top_k")) > 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_applications_against_union_find(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ws = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b))
          + "\u2028\u2029\u202f\u205f\u3000\ufeff")
    pdf = _pandas(spark, sf001, "applications", ["application_id", "email", "phone"])
    email_ok = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]{2,}")
    phone_ok = re.compile(r"\+?[\d\s()\-]{7,20}")
    parent = {i: i for i in pdf.application_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in pdf.itertuples():
        keys = []
        if r.email is not None:
            e = r.email.strip(ws)
            if e and email_ok.fullmatch(e):
                keys.append("e:" + e.lower())
        if r.phone is not None:
            p = r.phone.strip(ws)
            digits = re.sub(r"[^0-9]", "", p)
            if p and phone_ok.fullmatch(p) and len(digits) >= 7:
                keys.append("p:" + ("+" if p.startswith("+") else "") + digits)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.application_id)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.application_id
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    got = sorted(tuple(r) for r in A.link_duplicate_applications(spark, sf001)
                 .select("application_id", "group_id", "group_size").collect())
    assert got == want
    assert any(size > 1 for _, _, size in got)


def test_collapse_resends_against_sequential_scan(spark):
    # Made-up submissions: identical forms at 0, 5, 11, 14 and 30 minutes.
    minutes = [0, 5, 11, 14, 30, 31]
    rows = [(i + 1, "same", f"2024-01-01 00:{m:02d}:00") for i, m in enumerate(minutes)]
    rows.append((99, "other", "2024-01-01 00:00:00"))
    df = spark.createDataFrame(rows, "id long, form string, ts string").withColumn("ts", F.col("ts").cast("timestamp"))
    got = sorted((r.id, r.duplicates) for r in collapse_resends(df, ["form"], "ts", "id", 600).collect())
    assert got == [(1, 1), (3, 1), (5, 1), (99, 0)]


def test_collapse_resends_of_one_message_sent_all_day(spark):
    # Made-up feed: one message holds most rows, with bursts, ties in time and a missing sender.
    rng = random.Random(3)
    rows = [(i, None if i % 2 else "a", "again", rng.choice([rng.randrange(90_000), 500 * rng.randrange(180)])) for i in range(3000)]
    rows += [(3000 + i, "a", f"once {i}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, sender string, body string, s long").withColumn("ts", F.timestamp_seconds("s"))
    want, groups = {}, defaultdict(list)
    for i, sender, body, s in rows:
        groups[sender, body].append((s, i))
    for group in groups.values():
        start = None
        for s, i in sorted(group):
            if start is None or s - start[0] > 600:
                start = (s, i)
                want[i] = 0
            else:
                want[start[1]] += 1
    out = collapse_resends(df, ["sender", "body"], "ts", "id", 600)
    assert out.columns == [*df.columns, "duplicates"]
    got = out.collect()
    assert len(got) == len(want) and {r.id: r.duplicates for r in got} == want
    assert all((r.sender, r.body, r.s) == rows[r.id][1:] for r in got)


def test_intake_keeps_one_row_per_kept_submission(spark, sf001):
    out = A.application_intake_job(spark, sf001)
    n_in = spark.read.parquet(f"{sf001}/applications.parquet").count()
    rows = out.collect()
    assert len({r.application_id for r in rows}) == len(rows)
    assert sum(r.duplicates for r in rows) + len(rows) == n_in


def test_approx_parcels_within_tolerance(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/tracking_events.parquet")
    exact = ev.groupBy(F.lower(F.trim("carrier")).alias("carrier"),
                       F.to_date("event_ts").alias("day")).agg(F.count_distinct("tracking_number").alias("n"))
    got = L.approx_daily_parcels(spark, sf001).join(exact, ["carrier", "day"], "full").collect()
    assert all(r.parcels is not None and abs(r.parcels - r.n) <= 0.05 * r.n for r in got)


def test_transit_percentiles_within_rank_tolerance(spark, sf001):
    from opsframe.operators.shipping import current_shipments
    from opsframe.functions.time import hours_between
    sh = current_shipments(spark.read.parquet(f"{sf001}/shipments.parquet")).filter(
        F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
    vals = defaultdict(list)
    for r in sh.select(F.lower(F.trim("carrier")).alias("c"), F.upper(F.trim("dest_country")).alias("d"),
                       hours_between("delivered_at", "shipped_at").alias("h")).collect():
        vals[(r.c, r.d)].append(r.h)
    for r in L.transit_time_percentiles(spark, sf001).collect():
        v = sorted(vals[(r.carrier, r.dest_country)])
        n = len(v)
        assert r.n == n
        for p, got in ((0.5, r.p50_hours), (0.95, r.p95_hours)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def _anchor_groups(records, key, ts, ident, window):
    """Sequential reference: fold rows within ``window`` of their group's first row."""
    groups = defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    kept = {}
    for rows in groups.values():
        rows.sort(key=lambda r: (ts(r), ident(r)))
        anchor = None
        for r in rows:
            if anchor is None or ts(r) - anchor[0] > window:
                anchor = (ts(r), ident(r))
                kept[ident(r)] = 0
            else:
                kept[anchor[1]] += 1
    return kept


def _hashable(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(v)
    return v


def test_intake_job_against_sequential_reference(spark, sf001):
    from opsframe.operators.rules import FORM_ORDER
    rows = spark.read.parquet(f"{sf001}/applications.parquet").collect()
    kept = _anchor_groups(rows, lambda r: tuple(_hashable(r[f]) for f in FORM_ORDER),
                          lambda r: r.submitted_at.timestamp(), lambda r: r.application_id, 600)
    verdict = {r.application_id: (r.is_valid, r.n_errors) for r in A.validate_applications(spark, sf001).collect()}
    want = sorted((i, d) + verdict[i] for i, d in kept.items())
    got = sorted((r.application_id, r.duplicates, r.is_valid, r.n_errors)
                 for r in A.application_intake_job(spark, sf001).collect())
    assert got == want
    assert any(d > 0 for _, d, _, _ in got)


def test_email_ingest_against_sequential_reference(spark, sf001):
    emails = {r.email_id: r for r in spark.read.parquet(f"{sf001}/order_emails.parquet").collect()}
    kept = _anchor_groups(list(emails.values()), lambda r: (r.client_id, r.sender, r.body),
                          lambda r: r.received_at.timestamp(), lambda r: r.email_id, 86400)
    skus = {r.sku for r in spark.read.parquet(f"{sf001}/sku_catalog.parquet").select("sku").collect()}
    layouts = [re.compile(p) for p in (r"- +SKU +([0-9]+) +x +([0-9]+)", r"([0-9]+);([0-9]+);.*",
                                        r"Ref\. +([0-9]+) +Cantidad: +([0-9]+)",
                                        r"Item +#([0-9]+) +\(qty +([0-9]+)\)")]
    ws = ("\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b))
          + "\u2028\u2029\u202f\u205f\u3000\ufeff")
    want = []
    for eid in kept:
        lines = []
        for raw in emails[eid].body.split("\n"):
            t = (raw[:-1] if raw.endswith("\r") else raw).strip(ws)
            for p in layouts:
                m = p.fullmatch(t)
                if m:
                    lines.append((int(m.group(1)), int(m.group(2))))
                    break
        unknown = sum(1 for s, _ in lines if s not in skus)
        status = "parsed" if lines and unknown == 0 else "quarantined"
        want.append((eid, len(lines), sum(q for _, q in lines), unknown, status))
    got = sorted(tuple(r) for r in L.order_email_ingest(spark, sf001)
                 .select("email_id", "n_lines", "units", "unknown_skus", "status").collect())
    assert got == sorted(want)


def _lane_reference(rows):
    """Plain-Python lane measures over shipment version rows (dicts)."""
    latest = {}
    for r in rows:
        cur = latest.get(r["shipment_id"])
        if cur is None or r["updated_at"] > cur["updated_at"]:
            latest[r["shipment_id"]] = r
    lanes = defaultdict(lambda: {"n": 0, "delivered": 0, "on_time": 0, "incidents": 0, "hours": []})
    for r in latest.values():
        if r["shipped_at"] is None or r["carrier"] is None:
            continue
        code = re.sub(r"\s+", "", r["dest_postcode"] or "").upper()
        key = (r["carrier"].strip().lower(), r["origin_warehouse"],
               r["dest_country"].strip().upper() if r["dest_country"] is not None else None,
               code[:2] if code else None)
        g = lanes[key]
        g["n"] += 1
        if r["delivered_at"] is not None:
            g["hours"].append((r["delivered_at"] - r["shipped_at"]).total_seconds() / 3600)
            if r["promised_date"] is not None:
                g["delivered"] += 1
                g["on_time"] += r["delivered_at"].date() <= r["promised_date"]
        g["incidents"] += r["incident"] is not None
    return lanes


def _check_lanes(got_rows, lanes):
    assert len(got_rows) == len(lanes)
    for r in got_rows:
        g = lanes[(r.carrier, r.origin_warehouse, r.dest_country, r.postcode_prefix)]
        assert (r.shipments, r.delivered) == (g["n"], g["delivered"])
        want = g["on_time"] * 100.0 / g["delivered"] if g["delivered"] else None
        assert (r.on_time_pct is None) == (want is None)
        assert want is None or math.isclose(r.on_time_pct, want)
        assert math.isclose(r.incident_pct, g["incidents"] * 100.0 / g["n"])
        v = sorted(g["hours"])
        for p, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            if not v:
                assert got is None
                continue
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if math.isclose(x, got, abs_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


LANE_COLS = ["shipment_id", "carrier", "origin_warehouse", "dest_country", "dest_postcode", "shipped_at",
             "delivered_at", "promised_date", "incident", "updated_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lane_performance_against_python(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{path}/shipments.parquet").select(*LANE_COLS).collect()]
    _check_lanes(L.carrier_lane_performance(spark, path).collect(), _lane_reference(rows))


def test_lane_performance_odd_rows(spark):
    from datetime import date, datetime, timezone
    from opsframe.operators.shipping import lane_performance

    def ts(d, h=0):
        return datetime(2025, 3, d, h, tzinfo=timezone.utc)
    # Made-up shipment versions: padded labels, postcodes with spaces or
    # missing, a later version that moves the shipment to another lane,
    # an unshipped one, and one without a carrier.
    raw = [
        (1, " DHL ", "LAX", " es", "28 001", ts(1), ts(3), date(2025, 3, 3), None, ts(3)),
        (1, " DHL ", "LAX", " es", "28 001", ts(1), ts(3), date(2025, 3, 3), None, ts(3)),
        (2, "dhl", "LAX", "ES", "28999", ts(1), ts(5), date(2025, 3, 3), "lost", ts(5)),
        (3, "dhl", "LAX", "ES", None, ts(1), None, date(2025, 3, 3), None, ts(1)),
        (4, "ups", "ZAZ", "US", "9021", ts(1), None, None, None, ts(1)),
        (4, "ups", "ZAZ", "US", "10001", ts(1), ts(2, 12), None, None, ts(2)),
        (5, "ups", "ZAZ", "US", "10001", None, None, None, None, ts(1)),
        (6, None, "ZAZ", "US", "10001", ts(1), ts(2), None, None, ts(2)),
    ]
    schema = ("shipment_id long, carrier string, origin_warehouse string, dest_country string, "
              "dest_postcode string, shipped_at timestamp, delivered_at timestamp, promised_date date, "
              "incident string, updated_at timestamp")
    df = spark.createDataFrame(raw, schema)
    got = lane_performance(df).collect()
    _check_lanes(got, _lane_reference([dict(zip(LANE_COLS, r)) for r in raw]))
    by = {(r.carrier, r.postcode_prefix): r for r in got}
    assert by[("dhl", "28")].shipments == 2 and by[("dhl", "28")].on_time_pct == 50.0
    assert by[("dhl", None)].on_time_pct is None and by[("ups", "10")].p50_hours == 36.0
