"""Reference SQL (DuckDB dialect) for the profiling and cleaning jobs."""

PROFILE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(8 AS INTEGER) AS n_columns FROM stock_moves
"""

PROFILE_COLUMNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, name, type, CAST(non_missing AS BIGINT) AS non_missing FROM (
  SELECT 1 AS position, 'shipment_id' AS name, 'bigint' AS type, count(shipment_id) AS non_missing FROM shipments
  UNION ALL SELECT 2, 'client_id', 'bigint', count(client_id) FROM shipments
  UNION ALL SELECT 3, 'origin_warehouse', 'string', count(origin_warehouse) FROM shipments
  UNION ALL SELECT 4, 'dest_country', 'string', count(dest_country) FROM shipments
  UNION ALL SELECT 5, 'dest_postcode', 'string', count(dest_postcode) FROM shipments
  UNION ALL SELECT 6, 'carrier', 'string', count(carrier) FROM shipments
  UNION ALL SELECT 7, 'service_level', 'string', count(service_level) FROM shipments
  UNION ALL SELECT 8, 'tracking_number', 'string', count(tracking_number) FROM shipments
  UNION ALL SELECT 9, 'weight_kg', 'double', count(*) FILTER (WHERE weight_kg IS NOT NULL AND NOT isnan(weight_kg))
    FROM shipments
  UNION ALL SELECT 10, 'cost_cents', 'bigint', count(cost_cents) FROM shipments
  UNION ALL SELECT 11, 'created_at', 'timestamp', count(created_at) FROM shipments
  UNION ALL SELECT 12, 'shipped_at', 'timestamp', count(shipped_at) FROM shipments
  UNION ALL SELECT 13, 'promised_date', 'date', count(promised_date) FROM shipments
  UNION ALL SELECT 14, 'delivered_at', 'timestamp', count(delivered_at) FROM shipments
  UNION ALL SELECT 15, 'incident', 'string', count(incident) FROM shipments
  UNION ALL SELECT 16, 'updated_at', 'timestamp', count(updated_at) FROM shipments
)
"""

DROP_MISSING_ROWS_SQL = """
SELECT * FROM returns WHERE client_id IS NOT NULL AND sku IS NOT NULL AND value_cents IS NOT NULL
"""

FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(channel, 'unknown') AS channel, CAST(coalesce(satisfaction, 0) AS INTEGER) AS satisfaction)
FROM tickets
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM tracking_events"

COUNT_DUPLICATES_SQL = """
SELECT 'shipments' AS table_name, (SELECT count(*) FROM shipments) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)) AS rows_after
UNION ALL SELECT 'tracking_events', (SELECT count(*) FROM tracking_events),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracking_events))
UNION ALL SELECT 'stock_moves', (SELECT count(*) FROM stock_moves),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_moves))
UNION ALL SELECT 'returns', (SELECT count(*) FROM returns), (SELECT count(*) FROM (SELECT DISTINCT * FROM returns))
UNION ALL SELECT 'tickets', (SELECT count(*) FROM tickets), (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets))
UNION ALL SELECT 'order_emails', (SELECT count(*) FROM order_emails),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_emails))
"""

COUNT_DUPLICATES_RESULT_SQL = """
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_dropped
FROM (""" + COUNT_DUPLICATES_SQL + ")"

HEAD_ROWS_SQL = """
SELECT * FROM shipments ORDER BY created_at, shipment_id, updated_at LIMIT 5
"""

CLEAN_TABLE_SQL = """
SELECT DISTINCT return_id, shipment_id, client_id, sku, coalesce(reason, 'unknown') AS reason, requested_at,
       value_cents
FROM returns WHERE shipment_id IS NOT NULL AND requested_at IS NOT NULL
"""

CLEANING_REPORT_SQL = """
SELECT (SELECT count(*) FROM returns) AS rows_in, CAST(7 AS INTEGER) AS cols_in,
       CAST(7 AS INTEGER) AS cols_after_empty_drop,
       ['return_id', 'shipment_id', 'client_id', 'sku', 'reason', 'requested_at', 'value_cents'] AS final_columns,
       (SELECT count(*) FROM returns WHERE shipment_id IS NOT NULL AND requested_at IS NOT NULL)
         - (SELECT count(*) FROM (""" + CLEAN_TABLE_SQL + """)) AS rows_dropped_duplicates,
       (SELECT count(*) FROM (""" + CLEAN_TABLE_SQL + """)) AS rows_out,
       CAST(7 AS INTEGER) AS cols_out
"""

WRITE_PROCESSED_SQL = """
SELECT *, CAST(date_trunc('month', CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS request_month
FROM returns
"""
