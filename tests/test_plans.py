"""Physical plans: validation stays one projection over the scan, no Python
runs per row, scans read only the needed columns and filters reach Parquet."""

from __future__ import annotations

import contextlib
import io

from opsframe.plans import applications as A
from opsframe.plans import logistics as L


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue().split("== Physical Plan ==")[1]


def test_validation_is_one_scan_without_shuffle_or_python(spark, sf001):
    plan = _plan(A.validate_applications(spark, sf001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rule_check_reads_only_its_columns(spark, sf001):
    plan = _plan(A.rule_pattern_check(spark, sf001))
    assert "ReadSchema: struct<application_id:bigint,email:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(L.parcel_journey_times(spark, sf001))
    assert "PushedFilters: [IsNotNull(status)]" in plan
    assert "location" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_copies_are_removed_by_hash_aggregate(spark, sf001):
    plan = _plan(L.waste_rate(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "reference" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_broadcast_hint_only_within_the_checked_bound(spark):
    from opsframe.operators.joins import bounded_broadcast
    facts = spark.range(200).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    source = spark.range(1000)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = facts.join(bounded_broadcast(small, max_rows=50), "k")
        bounded_out = facts.join(bounded_broadcast(small, max_rows=50, bound=source), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(bounded_out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
