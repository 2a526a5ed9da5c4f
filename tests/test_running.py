"""Running totals over ranges, and the jobs built on them, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from opsframe.operators.enquiries import as_known_then
from opsframe.operators.percentiles import exact_percentile
from opsframe.operators.reservations import reserve_stock
from opsframe.operators.running import running
from opsframe.plans import logistics as L

START = datetime(2025, 3, 1)


def test_running_sum_and_max_of_a_group_with_most_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice([None, 1, 5, -2, 9])) for i in range(20_000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i int, v int")
    total, most = Counter(), {}
    sums, tops = {}, {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            total[g] += v
            most[g] = max(most.get(g, v), v)
        sums[i], tops[i] = total[g] if g in most else None, most.get(g)
    assert {r.i: r.out for r in running(df, ["g"], ["i"], F.col("v"), "out").collect()} == sums
    assert {r.i: r.out for r in running(df, ["g"], ["i"], F.col("v"), "out", F.max).collect()} == tops
    assert running(df.limit(0), ["g"], ["i"], F.col("v"), "out").count() == 0


def test_a_hot_group_spreads_over_tasks(spark):
    df = spark.range(40_000).select(F.lit(1).alias("g"), F.col("id").alias("i"))
    spread = df.repartitionByRange(8, "g", "i").groupBy(F.spark_partition_id()).count()
    assert spread.count() == 8 and spread.agg(F.max("count")).first()[0] < 10_000


def test_facts_received_later_play_no_part(spark):
    rng = random.Random(7)
    facts = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(500), (rng.randrange(500), f"f{i}")) for i in range(3000)]
    asks = [(i, rng.choice([1, 1, 2, 3, None]), rng.choice([rng.randrange(-5, 500), None])) for i in range(1500)]
    got = as_known_then(spark.createDataFrame(asks, "id int, k int, at int"),
                        spark.createDataFrame(facts, "k int, seen int, what struct<happened:int,name:string>"),
                        "k", "at", "seen", F.col("what"), "best")
    by_key = defaultdict(list)
    for k, seen, what in facts:
        by_key[k].append((seen, what))
    want = {i: max((w for seen, w in by_key[k] if seen <= at), default=None) if None not in (k, at) else None for i, k, at in asks}
    assert {r.id: tuple(r.best) if r.best else None for r in got.collect()} == want


def plain_reservations(lines, moves):
    """``moves``: SKU, time, quantity."""
    left, out = {}, {}
    for line in sorted(lines, key=lambda r: (r[4], r[0], r[1])):
        email, no, sku, quantity, at = line
        day = at.replace(hour=0, minute=0, second=0, microsecond=0)
        if (sku, day) not in left:
            left[sku, day] = max(0, sum(q or 0 for s, t, q in moves if s == sku and t < day))
        got = min(quantity, left[sku, day])
        left[sku, day] -= got
        out[email, no] = (got, quantity - got)
    return out


def test_reservations_of_one_sku_with_most_lines(spark):
    rng = random.Random(3)
    at = lambda: START + timedelta(minutes=rng.randrange(6 * 24 * 60))
    codes = {1: ("L1", "Z/1"), 2: ("L2", None), 3: (None, "Z/3"), 4: ("L4", "Z/4")}
    catalog = [(sku, a, b) for sku, (a, b) in codes.items()]
    moves = [(i, rng.choice(["LAX", "ZAZ"]), rng.choice([1, 1, 2, 3]), rng.choice([None, 900, -300, 40]), at()) for i in range(400)]
    known = {("LAX", s): a for s, (a, _) in codes.items() if a} | {("ZAZ", s): b for s, (_, b) in codes.items() if b}
    rows = [(i, w, "unknown" if (w, s) not in known else known[w, s], q, t) for i, w, s, q, t in moves]
    lines = [(i, n, rng.choice([1] * 6 + [2, 3, 4]), rng.choice([0, 1, 7, 30]), t) for i in range(3000) for t in [at()] for n in (2, 1)]
    lines += [(9000, 1, 1, 2**62, START + timedelta(days=2)), (9001, 1, 1, 2**62, START + timedelta(days=2)), (9002, 1, 77, 5, START)]
    got = reserve_stock(
        spark.createDataFrame(lines, "email_id long, line_no int, sku long, quantity long, received_at timestamp"),
        spark.createDataFrame(rows + rows[:50], "move_id long, warehouse string, sku_code string, quantity long, moved_at timestamp"),
        spark.createDataFrame(catalog, "sku long, lax_code string, zaz_code string")).collect()
    counted = [(s, t, q) for i, w, s, q, t in moves if (w, s) in known]
    assert {(r.email_id, r.line_no): (r.reserved, r.missing) for r in got} == plain_reservations(lines, counted)


@pytest.mark.parametrize("again", [1, 2])
def test_reservation_job_stores_lines_and_shortages_once(spark, sf001, scratch, again):
    for _ in range(again):
        got = L.order_stock_reservations(spark, sf001, scratch)
    lines = spark.read.parquet(f"{scratch}/ingest/order_lines")
    assert got.count() == lines.count() == got.select("email_id", "line_no").distinct().count() > 0
    stored = spark.read.parquet(f"{scratch}/reserved_lines").select(*got.columns)
    assert rows_of_spark(stored, got.columns) == rows_of_spark(got, got.columns)
    short = spark.read.parquet(f"{scratch}/shortages").agg(F.sum("missing")).first()[0]
    assert short == got.agg(F.sum("missing")).first()[0]


def test_percentile_of_very_uneven_groups(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["hot"] * 9 + ["b"]), rng.choice([7, 7, rng.randrange(2**40), rng.randrange(5000)])) for _ in range(20_000)]
    rows += [("one", 2**48 - 1), ("none", None), (None, 3), *[("ten", i) for i in range(10)]]
    df = spark.createDataFrame(rows, "g string, v long")
    for percent in (1, 50, 90, 100):
        got = {r.g: r.p for r in exact_percentile(df, ["g"], F.col("v"), percent, "p").collect()}
        by_group = defaultdict(list)
        for g, v in rows:
            if None not in (g, v):
                by_group[g].append(v)
        assert got == {g: sorted(v)[-(-len(v) * percent // 100) - 1] for g, v in by_group.items()}
