"""Each job against its reference SQL, on regular tables and on the odd copy
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import DATA_DIR, assert_same, duck_for
from opsframe.plans import applications as A
from opsframe.plans import applications_sql as AQ
from opsframe.plans import cleaning as C
from opsframe.plans import cleaning_sql as CQ
from opsframe.plans import logistics as L
from opsframe.plans import logistics_sql as LQ
from opsframe.streaming import jobs as S

JOBS = {
    "validate_applications": (A.validate_applications, AQ.VALIDATE_APPLICATIONS_SQL),
    "application_violations": (A.application_violations, AQ.APPLICATION_VIOLATIONS_SQL),
    "rejection_reasons_summary": (A.rejection_reasons_summary, AQ.REJECTION_REASONS_SUMMARY_SQL),
    "first_invalid_field": (A.first_invalid_field_of_applications, AQ.FIRST_INVALID_FIELD_SQL),
    "split_valid_applications": (A.split_valid_applications, AQ.SPLIT_VALID_APPLICATIONS_SQL),
    "rule_required_check": (A.rule_required_check, AQ.RULE_REQUIRED_CHECK_SQL),
    "rule_pattern_check": (A.rule_pattern_check, AQ.RULE_PATTERN_CHECK_SQL),
    "rule_min_length_check": (A.rule_min_length_check, AQ.RULE_MIN_LENGTH_CHECK_SQL),
    "rule_one_of_check": (A.rule_one_of_check, AQ.RULE_ONE_OF_CHECK_SQL),
    "rule_integer_range_check": (A.rule_integer_range_check, AQ.RULE_INTEGER_RANGE_CHECK_SQL),
    "rule_number_range_check": (A.rule_number_range_check, AQ.RULE_NUMBER_RANGE_CHECK_SQL),
    "rule_not_before_check": (A.rule_not_before_check, AQ.RULE_NOT_BEFORE_CHECK_SQL),
    "rule_accepted_check": (A.rule_accepted_check, AQ.RULE_ACCEPTED_CHECK_SQL),
    "rule_any_selected_check": (A.rule_any_selected_check, AQ.RULE_ANY_SELECTED_CHECK_SQL),
    "validate_application_stream": (S.validate_application_stream, AQ.VALIDATE_APPLICATIONS_SQL),
    "profile_shape": (C.profile_stock_moves_shape, CQ.PROFILE_SHAPE_SQL),
    "profile_columns": (C.profile_shipment_columns, CQ.PROFILE_COLUMNS_SQL),
    "drop_missing_rows": (C.returns_with_required_fields, CQ.DROP_MISSING_ROWS_SQL),
    "fill_missing": (C.tickets_with_defaults, CQ.FILL_MISSING_SQL),
    "drop_duplicate_rows": (C.distinct_scans, CQ.DROP_DUPLICATE_ROWS_SQL),
    "count_duplicates": (C.duplicate_counts, CQ.COUNT_DUPLICATES_RESULT_SQL),
    "head_rows": (C.first_shipments, CQ.HEAD_ROWS_SQL),
    "clean_table": (C.clean_returns, CQ.CLEAN_TABLE_SQL),
    "cleaning_report": (C.clean_returns_report, CQ.CLEANING_REPORT_SQL),
    "write_processed": (C.store_returns_by_month, CQ.WRITE_PROCESSED_SQL),
    "incident_rate": (L.incident_rate, LQ.INCIDENT_RATE_SQL),
    "average_shipping_cost": (L.average_shipping_cost, LQ.AVERAGE_SHIPPING_COST_SQL),
    "on_time_delivery": (L.on_time_delivery, LQ.ON_TIME_DELIVERY_SQL),
    "daily_orders_served": (L.daily_orders_served, LQ.DAILY_ORDERS_SERVED_SQL),
    "carrier_scorecard": (L.carrier_scorecard, LQ.CARRIER_SCORECARD_SQL),
    "select_carrier": (L.select_carrier, LQ.SELECT_CARRIER_SQL),
    "return_rates": (L.return_rates, LQ.RETURN_RATES_SQL),
    "shipment_volume_trend": (L.shipment_volume_trend, LQ.SHIPMENT_VOLUME_TREND_SQL),
    "waste_rate": (L.waste_rate, LQ.WASTE_RATE_SQL),
    "unified_inventory": (L.unified_inventory, LQ.UNIFIED_INVENTORY_SQL),
    "low_stock": (L.low_stock, LQ.LOW_STOCK_SQL),
    "unmapped_sku_codes": (L.unmapped_sku_codes, LQ.UNMAPPED_SKU_CODES_SQL),
    "stock_days_of_cover": (L.stock_days_of_cover, LQ.STOCK_DAYS_OF_COVER_SQL),
    "inventory_discrepancies": (L.inventory_discrepancies, LQ.INVENTORY_DISCREPANCIES_SQL),
    "daily_stock_snapshot": (L.daily_stock_snapshot, LQ.DAILY_STOCK_SNAPSHOT_SQL),
    "stockout_days": (L.stockout_days, LQ.STOCKOUT_DAYS_SQL),
    "live_inventory": (S.live_inventory_stream, LQ.LIVE_INVENTORY_SQL),
    "latest_tracking_status": (S.latest_tracking_status_stream, LQ.LATEST_TRACKING_STATUS_SQL),
    "latest_tracking_status_batch": (L.latest_tracking_status, LQ.LATEST_TRACKING_STATUS_SQL),
    "hub_dwell_times": (L.hub_dwell_times, LQ.HUB_DWELL_TIMES_SQL),
    "parcel_journey_times": (L.parcel_journey_times, LQ.PARCEL_JOURNEY_TIMES_SQL),
    "windowed_scan_rates": (L.windowed_scan_rates, LQ.WINDOWED_SCAN_RATES_SQL),
    "scan_stream_dedup": (S.scan_stream_dedup, LQ.SCAN_STREAM_DEDUP_SQL),
    "stock_age": (L.stock_age, LQ.STOCK_AGE_SQL),
    "delivery_reconciliation": (L.delivery_reconciliation, LQ.DELIVERY_RECONCILIATION_SQL),
    "warehouse_backlog": (L.warehouse_backlog, LQ.WAREHOUSE_BACKLOG_SQL),
    "top_returns": (L.top_returns, LQ.TOP_RETURNS_SQL),
    "approve_returns": (L.approve_returns, LQ.APPROVE_RETURNS_SQL),
    "ticket_parcel_answers": (L.ticket_parcel_answers, LQ.TICKET_PARCEL_ANSWERS_SQL),
    "stalled_parcels": (S.stalled_parcels_stream, LQ.STALLED_PARCELS_SQL),
    "ticket_metrics": (L.ticket_metrics, LQ.TICKET_METRICS_SQL),
    "frustration_flags": (L.frustration_flags, LQ.FRUSTRATION_FLAGS_SQL),
    "client_monthly_report": (L.client_monthly_report, LQ.CLIENT_MONTHLY_REPORT_SQL),
    "renewal_risk": (L.renewal_risk, LQ.RENEWAL_RISK_SQL),
    "contract_expiry_alerts": (L.contract_expiry_alerts, LQ.CONTRACT_EXPIRY_ALERTS_SQL),
    "executive_kpis": (L.executive_kpis, LQ.EXECUTIVE_KPIS_SQL),
    "live_executive_kpis": (S.live_executive_kpis_stream, LQ.EXECUTIVE_KPIS_SQL),
    "threshold_alerts": (L.threshold_alerts, LQ.THRESHOLD_ALERTS_SQL),
    "extract_order_lines": (L.extract_order_lines, LQ.EXTRACT_ORDER_LINES_SQL),
    "shipment_upsert": (S.shipment_upsert_job, LQ.SHIPMENT_UPSERT_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_DIR, f))]
_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = JOBS[name]
    path = os.path.join(DATA_DIR, folder)
    assert_same(job(spark, path), _duck(path), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_inventory_job_stores_the_unmapped_report(spark, folder, scratch):
    path = os.path.join(DATA_DIR, folder)
    L.unified_inventory(spark, path, out_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/unmapped_sku_codes")
    assert_same(stored, _duck(path), LQ.UNMAPPED_SKU_CODES_SQL)
