"""Client and executive reports built from several fact tables.

Each fact table is aggregated to the report's grain on its own first
(partial aggregates, one shuffle each); the small per-grain results are
then combined with a union and one more aggregate instead of outer joins.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.numbers import ratio_pct
from opsframe.functions.text import js_trim
from opsframe.functions.time import utc_date, utc_month, utc_week
from opsframe.operators.dedup import distinct_by_key
from opsframe.operators.shipping import current_shipments
from opsframe.operators.support import valid_satisfaction

_COUNTS = ("shipments", "delivered", "late", "returns", "tickets", "sat_sum", "sat_n")


def _aligned(df: DataFrame, keys: list[str], **present: Column) -> DataFrame:
    cols = [F.col(k) for k in keys]
    for c in _COUNTS:
        cols.append((present[c] if c in present else F.lit(0)).cast("long").alias(c))
    return df.select(*cols)


def client_monthly_report(shipments: DataFrame, returns: DataFrame, tickets: DataFrame) -> DataFrame:
    """Shipments, deliveries, late deliveries, returns and tickets per client and month."""
    keys = ["client_id", "month"]
    s = current_shipments(shipments, "client_id", "created_at", "delivered_at", "promised_date")
    delivered = F.col("delivered_at").isNotNull()
    late = delivered & F.col("promised_date").isNotNull() & (utc_date("delivered_at") > F.col("promised_date"))
    s_agg = s.groupBy("client_id", utc_month("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(delivered).alias("d"), F.count_if(late).alias("l"))
    r = distinct_by_key(returns, "return_id", keep=["client_id", "requested_at"]) \
        .filter(F.col("client_id").isNotNull())
    r_agg = r.groupBy("client_id", utc_month("requested_at").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    t = distinct_by_key(tickets, "ticket_id", keep=["client_id", "opened_at", "satisfaction"]) \
        .filter(F.col("client_id").isNotNull())
    sat = valid_satisfaction(F.col("satisfaction"))
    t_agg = t.groupBy("client_id", utc_month("opened_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sat).alias("ss"), F.count(sat).alias("sn"))
    parts = [
        _aligned(s_agg, keys, shipments=F.col("n"), delivered=F.col("d"), late=F.col("l")),
        _aligned(r_agg, keys, returns=F.col("n")),
        _aligned(t_agg, keys, tickets=F.col("n"), sat_sum=F.coalesce(F.col("ss"), F.lit(0)),
                 sat_n=F.col("sn")),
    ]
    merged = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return merged.filter((F.col("shipments") + F.col("returns") + F.col("tickets")) > 0).select(
        *keys, *[F.col(c).cast("long").alias(c) for c in ("shipments", "delivered", "late", "returns", "tickets")],
        F.try_divide(F.col("sat_sum").cast("double"), F.col("sat_n").cast("double")).alias("avg_satisfaction"))


RISK_WEIGHTS = {"late_pct": 0.5, "return_pct": 0.3, "ticket_pct": 0.2}


def renewal_risk(report: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted score of late, return and ticket rates per client, with its parts."""
    w = weights or RISK_WEIGHTS
    tot = report.groupBy("client_id").agg(*[F.sum(c).alias(c) for c in
                                            ("shipments", "delivered", "late", "returns", "tickets")])
    comps = tot.select(
        "client_id",
        ratio_pct("late", "delivered").alias("late_pct"),
        ratio_pct("returns", "shipments").alias("return_pct"),
        ratio_pct("tickets", "shipments").alias("ticket_pct"))
    score = sum((F.lit(float(v)) * F.coalesce(F.col(k), F.lit(0.0)) for k, v in w.items()), F.lit(0.0))
    return comps.withColumn("risk_score", score)


def contract_expiry_alerts(accounts: DataFrame, as_of, near_days: int = 30, far_days: int = 90) -> DataFrame:
    """Accounts whose contract ends within ``far_days`` of ``as_of``, banded."""
    day = F.lit(str(as_of if isinstance(as_of, (_dt.date, str)) else as_of)).cast("date")
    left = F.datediff("contract_end", day)
    a = accounts.filter(F.col("contract_end").isNotNull()).withColumn("days_left", left.cast("int"))
    return a.filter(F.col("days_left").between(0, far_days)).select(
        "client_id", js_trim("name").alias("name"), "contract_end", "days_left",
        F.when(F.col("days_left") <= near_days, F.lit(f"0-{near_days}"))
        .otherwise(F.lit(f"{near_days + 1}-{far_days}")).alias("band"))


WAREHOUSE_COUNTRY = {"LAX": "US", "ZAZ": "ES"}


def _country_of(origin: Column) -> Column:
    expr = None
    for wh, c in WAREHOUSE_COUNTRY.items():
        expr = F.when(origin == wh, F.lit(c)) if expr is None else expr.when(origin == wh, F.lit(c))
    return expr


# What a week and country add up: shipments, cost, deliveries with a promise, those on time, returns,
# and the sum and number of satisfaction ratings.
KPI_SUMS = ("n", "cost", "dl", "ot", "ret", "ss", "sn")


def _kpi_row(at: str, **sums: Column) -> list[Column]:
    return [utc_week(at).alias("week"), *(sums.get(c, F.lit(0)).cast("long").alias(c) for c in KPI_SUMS)]


def shipment_sums() -> list[Column]:
    """What one current shipment adds to its week."""
    d = utc_date("delivered_at")
    delivered = d.isNotNull() & F.col("promised_date").isNotNull()
    return _kpi_row("created_at", n=F.lit(1), cost=F.coalesce("cost_cents", F.lit(0)), dl=F.when(delivered, 1).otherwise(0),
                    ot=F.when(delivered & (d <= F.col("promised_date")), 1).otherwise(0))


def return_sums() -> list[Column]:
    """What one return adds to its week."""
    return _kpi_row("requested_at", ret=F.lit(1))


def ticket_sums() -> list[Column]:
    """What one support ticket adds to its week."""
    sat = valid_satisfaction(F.col("satisfaction"))
    return _kpi_row("opened_at", ss=F.coalesce(sat, F.lit(0)), sn=F.when(sat.isNotNull(), 1).otherwise(0))


def operating_country() -> Column:
    """Country of the warehouse that a shipment left from."""
    return _country_of(F.col("origin_warehouse")).alias("country")


def kpi_table(rows: DataFrame) -> DataFrame:
    """Weekly KPIs per country and overall from rows of ``week``, ``country`` and the sums.

    ``rollup`` adds the ``ALL`` rows in the same aggregate.
    """
    agg = rows.rollup("week", "country").agg(*[F.sum(c).cast("long").alias(c) for c in KPI_SUMS], F.grouping_id().alias("__level"))
    agg = agg.filter((F.col("__level") < 3) & F.col("week").isNotNull())
    return agg.filter(F.col("n") > 0).select(
        "week",
        F.when(F.col("__level") == 1, F.lit("ALL")).otherwise(F.col("country")).alias("country"),
        F.col("n").alias("shipments"), F.col("cost").alias("cost_cents"),
        ratio_pct("ot", "dl").alias("on_time_pct"), F.col("ret").alias("returns"),
        F.try_divide(F.col("ss").cast("double"), F.col("sn").cast("double")).alias("avg_satisfaction"))


def executive_kpis(shipments: DataFrame, returns: DataFrame, tickets: DataFrame) -> DataFrame:
    """Weekly volume, cost, on-time rate, returns and satisfaction per country and overall.

    Countries are the operating country of the origin warehouse.
    """
    s = current_shipments(shipments, "origin_warehouse", "created_at", "cost_cents", "delivered_at", "promised_date")
    country = s.select("shipment_id", operating_country())
    r = distinct_by_key(returns, "return_id", keep=["shipment_id", "requested_at"]).join(country, "shipment_id")
    t = distinct_by_key(tickets, "ticket_id", keep=["shipment_id", "opened_at", "satisfaction"]).join(country, "shipment_id")
    return kpi_table(s.select(operating_country(), *shipment_sums())
                     .unionByName(r.select("country", *return_sums())).unionByName(t.select("country", *ticket_sums())))


def contributions(facts: DataFrame) -> DataFrame:
    """What shipments add to each week and country, from ``live_facts`` of them."""
    register = facts.filter("week is null and register is not null").select("shipment_id", "register.*")
    later = facts.filter("week is not null").select("shipment_id", "week", *KPI_SUMS)
    return register.select(operating_country(), *shipment_sums()).unionByName(
        later.join(register.select("shipment_id", operating_country()), "shipment_id").drop("shipment_id"))


def live_facts(shipments: DataFrame, returns: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per shipment with its newest ``register`` entry, and one per week of its returns and ratings.

    Works on streams as well; returns and tickets must be free of copies.
    """
    entry = F.struct("updated_at", "origin_warehouse", "created_at", "cost_cents", "delivered_at", "promised_date")
    rows = shipments.select("shipment_id", entry.alias("register"))
    for part, sums in ((returns, return_sums()), (tickets, ticket_sums())):
        rows = rows.unionByName(part.filter("shipment_id is not null").select("shipment_id", *sums), allowMissingColumns=True)
    return rows.groupBy("shipment_id", "week").agg(
        F.max_by("register", "register.updated_at").alias("register"), *(F.sum(c).alias(c) for c in KPI_SUMS))


# Bounds per weekly metric (metric: lo, hi); None leaves that side open.
KPI_LIMITS = {
    "on_time_pct": (90.0, None),
    "avg_satisfaction": (3.5, None),
    "cost_per_shipment": (None, 1500.0),
    "return_pct": (None, 25.0),
}


def threshold_alerts(kpis: DataFrame, limits: dict | None = None) -> DataFrame:
    """KPI values below their lower or above their upper bound; bounds pass."""
    limits = limits or KPI_LIMITS
    metric_exprs = {
        "on_time_pct": F.col("on_time_pct"),
        "avg_satisfaction": F.col("avg_satisfaction"),
        "cost_per_shipment": F.try_divide(F.col("cost_cents").cast("double"), F.col("shipments").cast("double")),
        "return_pct": ratio_pct("returns", "shipments"),
    }
    entries = [
        F.struct(F.lit(m).alias("metric"), metric_exprs[m].cast("double").alias("value"),
                 F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))
        for m, (lo, hi) in limits.items()
    ]
    long = kpis.select("week", "country", F.inline(F.array(*entries)))
    v = F.col("value")
    breach = (F.col("lo").isNotNull() & (v < F.col("lo"))) | (F.col("hi").isNotNull() & (v > F.col("hi")))
    return long.filter(v.isNotNull() & breach)

