"""Logistics jobs over the operational tables: inventory, carriers, returns,
support, reporting and search.  Each takes a session and the folder that
holds the tables; jobs that store outputs also take an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators import emails as E
from opsframe.operators import enquiries as EN
from opsframe.operators import inventory as I
from opsframe.operators import reporting as R
from opsframe.operators import reservations as RS
from opsframe.operators import returns as RT
from opsframe.operators import shipping as S
from opsframe.operators import support as SU
from opsframe.operators import tracking as TR
from opsframe.operators import vector_index as V
from opsframe.operators.search import cosine_top_k
from opsframe.session import checkpoint_root, work_path
from opsframe.sources.files import write_processed
from opsframe.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


# Inventory ---------------------------------------------------------------

def unified_inventory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stock per SKU and warehouse with SKU totals; stores the unmapped-code report."""
    moves, catalog = _t(spark, root, "stock_moves"), _t(spark, root, "sku_catalog")
    out_dir = out_dir or work_path(spark, "inventory", source=root)
    # Both outputs come from one pass over the movements; the small result
    # is stored once so the report write and the returned table share it.
    checkpoint_root(spark)
    levels = I.stock_levels(moves, catalog).checkpoint()
    I.unmapped_from_levels(levels).write.mode("overwrite").parquet(f"{out_dir}/unmapped_sku_codes")
    return I.stock_from_levels(levels)


def unmapped_sku_codes(spark: SparkSession, root: str) -> DataFrame:
    """Movement codes (per warehouse) that match no catalog SKU, with row counts."""
    return I.unmapped_codes(_t(spark, root, "stock_moves"), _t(spark, root, "sku_catalog"))


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    return I.low_stock(_t(spark, root, "stock_moves"), _t(spark, root, "sku_catalog"))


def stock_days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left at the last four weeks' pick rate, per code and warehouse."""
    return I.days_of_cover(_t(spark, root, "stock_moves"))


def stock_age(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that the stock on hand consists of, with their age, to find goods that no longer sell."""
    return I.stock_age(_t(spark, root, "stock_moves"))


def inventory_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return I.inventory_discrepancies(_t(spark, root, "stock_counts"), _t(spark, root, "stock_moves"))


def daily_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return I.daily_stock_snapshot(_t(spark, root, "stock_moves"))


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    return I.stockout_days(_t(spark, root, "stock_moves"))


def waste_rate(spark: SparkSession, root: str) -> DataFrame:
    return I.waste_rate(_t(spark, root, "stock_moves"))


# Shipments and carriers --------------------------------------------------

def carrier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return S.carrier_scorecard(_t(spark, root, "shipments"))


def select_carrier(spark: SparkSession, root: str) -> DataFrame:
    return S.select_carrier(_t(spark, root, "shipments"), _t(spark, root, "carrier_rates"))


def incident_rate(spark: SparkSession, root: str) -> DataFrame:
    return S.incident_rate(_t(spark, root, "shipments"))


def average_shipping_cost(spark: SparkSession, root: str) -> DataFrame:
    return S.average_shipping_cost(_t(spark, root, "shipments"))


def shipment_volume_trend(spark: SparkSession, root: str) -> DataFrame:
    return S.volume_trend(_t(spark, root, "shipments"))


def on_time_delivery(spark: SparkSession, root: str) -> DataFrame:
    return S.on_time_delivery(_t(spark, root, "shipments"))


def daily_orders_served(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_dispatches(_t(spark, root, "shipments"))


def transit_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return S.transit_time_percentiles(_t(spark, root, "shipments"))


def carrier_lane_performance(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate, incidents and transit percentiles per carrier lane."""
    return S.lane_performance(_t(spark, root, "shipments"))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    return S.return_rates(_t(spark, root, "shipments"), _t(spark, root, "returns"))


# Tracking ----------------------------------------------------------------

def latest_tracking_status(spark: SparkSession, root: str) -> DataFrame:
    return TR.latest_tracking_status(_t(spark, root, "tracking_events"))


def parcel_journey_times(spark: SparkSession, root: str) -> DataFrame:
    return TR.parcel_journey_times(_t(spark, root, "tracking_events"))


def hub_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return TR.hub_dwell_times(_t(spark, root, "tracking_events"))


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries on which the register and the scans disagree, to correct before on-time figures go out."""
    return S.delivery_conflicts(_t(spark, root, "shipments"), _t(spark, root, "tracking_events"))


def warehouse_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders that came in, left and still waited in each warehouse, day by day."""
    return S.warehouse_backlog(_t(spark, root, "shipments"), _t(spark, root, "shipment_handling"))


def approx_daily_parcels(spark: SparkSession, root: str) -> DataFrame:
    return TR.approx_daily_parcels(_t(spark, root, "tracking_events"))


def windowed_scan_rates(spark: SparkSession, root: str) -> DataFrame:
    return TR.windowed_scan_rates(_t(spark, root, "tracking_events"))


# Returns -----------------------------------------------------------------

def top_returns(spark: SparkSession, root: str) -> DataFrame:
    return RT.top_returns(_t(spark, root, "returns"), _t(spark, root, "sku_catalog"))


def approve_returns(spark: SparkSession, root: str) -> DataFrame:
    return RT.approve_returns(_t(spark, root, "returns"), _t(spark, root, "shipments"),
                              _t(spark, root, "accounts"))


# Support -----------------------------------------------------------------

def ticket_metrics(spark: SparkSession, root: str) -> DataFrame:
    return SU.ticket_metrics(_t(spark, root, "tickets"))


def ticket_parcel_answers(spark: SparkSession, root: str) -> DataFrame:
    """For each ticket its parcel's status and latest return, as known when it was opened."""
    return EN.ticket_parcel_answers(*(_t(spark, root, t) for t in ("tickets", "shipments", "tracking_events", "returns", "accounts")))


def frustration_flags(spark: SparkSession, root: str) -> DataFrame:
    return SU.frustration_flags(_t(spark, root, "tickets"))


def recurring_questions(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with nearly the same text, grouped and counted, for the knowledge base to answer."""
    return SU.recurring_questions(_t(spark, root, "tickets"))


# Reports -----------------------------------------------------------------

def client_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return R.client_monthly_report(_t(spark, root, "shipments"), _t(spark, root, "returns"),
                                   _t(spark, root, "tickets"))


def renewal_risk(spark: SparkSession, root: str) -> DataFrame:
    return R.renewal_risk(client_monthly_report(spark, root))


CONTRACT_AS_OF = "2025-07-01"


def contract_expiry_alerts(spark: SparkSession, root: str, as_of: str = CONTRACT_AS_OF) -> DataFrame:
    return R.contract_expiry_alerts(_t(spark, root, "accounts"), as_of)


def executive_kpis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weekly KPI table for the Monday report, stored and read back."""
    out_dir = out_dir or work_path(spark, "reports", "weekly_kpis", source=root)
    kpis = R.executive_kpis(_t(spark, root, "shipments"), _t(spark, root, "returns"),
                            _t(spark, root, "tickets"))
    return write_processed(kpis, out_dir)


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    kpis = R.executive_kpis(_t(spark, root, "shipments"), _t(spark, root, "returns"),
                            _t(spark, root, "tickets"))
    return R.threshold_alerts(kpis)


# Emails ------------------------------------------------------------------

def extract_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return E.extract_order_lines(_t(spark, root, "order_emails"))


def order_email_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold re-sent emails, store parsed lines and quarantine the rest.

    Outputs under ``out_dir``: ``order_lines`` (lines of parsed emails) and
    ``quarantine`` (emails with no lines or unknown SKUs, with a reason);
    both are replaced on rerun, so lines are never stored twice.
    """
    out_dir = out_dir or work_path(spark, "orders", "email_ingest", source=root)
    checkpoint_root(spark)
    kept = E.fold_resent_emails(_t(spark, root, "order_emails"))
    lines = kept.select("email_id", "client_id", "received_at",
                        F.explode(E.order_lines_column(F.col("body"))).alias("l")) \
        .select("email_id", "client_id", "received_at", "l.line_no", "l.sku", "l.quantity")
    lines = lines.checkpoint()
    summary = E.ingest_summary(lines, _t(spark, root, "sku_catalog")).checkpoint()
    parsed = summary.filter(F.col("status") == "parsed").select("email_id")
    lines.join(parsed, "email_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/order_lines")
    summary.filter(F.col("status") == "quarantined").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return summary.select("email_id", "n_lines", "units", "unknown_skus", "status")


def order_stock_reservations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Serve each day's emailed order lines from the stock of both warehouses, in order of arrival.

    Stores ``reserved_lines`` for picking and ``shortages`` per day and SKU for purchasing under
    ``out_dir``; a rerun replaces both.
    """
    out_dir = out_dir or work_path(spark, "orders", "reservations", source=root)
    order_email_ingest(spark, root, f"{out_dir}/ingest")
    lines = spark.read.parquet(f"{out_dir}/ingest/order_lines")
    reserved = write_processed(RS.reserve_stock(lines, _t(spark, root, "stock_moves"), _t(spark, root, "sku_catalog")),
                               f"{out_dir}/reserved_lines")
    RS.shortages(reserved).write.mode("overwrite").parquet(f"{out_dir}/shortages")
    return reserved.select("email_id", "line_no", "sku", "quantity", "reserved", "missing")


def email_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return E.near_duplicate_pairs(_t(spark, root, "order_emails"))


# Search ------------------------------------------------------------------

def knowledge_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top-5 passages for the query batch (every hundredth vector id)."""
    emb = _t(spark, root, "embeddings")
    queries = emb.filter(F.col("vec_id") % 100 == 0)
    return cosine_top_k(queries, emb, k=k)


def related_passages(spark: SparkSession, root: str) -> DataFrame:
    """Five most similar other passages of each, by a stored index of all passages."""
    return V.related_passages(spark, _t(spark, root, "embeddings"))
