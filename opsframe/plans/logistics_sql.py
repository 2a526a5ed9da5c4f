"""Reference SQL (DuckDB dialect) for the logistics jobs.

Each constant restates what one job returns over the tables registered as
views under their own names; tests compare the Spark job with it.  UTC
calendar days are taken with ``AT TIME ZONE 'UTC'``.
"""

_CURRENT_SHIPMENTS = """
cur AS (
  SELECT * FROM shipments
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1
)"""

INCIDENT_RATE_SQL = "WITH" + _CURRENT_SHIPMENTS + """
SELECT lower(trim(carrier)) AS carrier,
       CAST(date_trunc('month', CAST(shipped_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS shipments, count(incident) AS incidents,
       count(incident) * 100.0 / count(*) AS rate_pct
FROM cur WHERE shipped_at IS NOT NULL GROUP BY 1, 2
"""

AVERAGE_SHIPPING_COST_SQL = "WITH" + _CURRENT_SHIPMENTS + """
SELECT client_id, origin_warehouse, count(cost_cents) AS n_costed,
       CAST(sum(cost_cents) AS BIGINT) AS total_cents,
       CASE WHEN count(cost_cents) > 0 THEN sum(cost_cents) * 1.0 / count(cost_cents) END AS avg_cents,
       coalesce(sum(cost_cents), 0) * 1.0 / count(*) AS avg_cents_zero_fill
FROM cur GROUP BY 1, 2
"""

ON_TIME_DELIVERY_SQL = "WITH" + _CURRENT_SHIPMENTS + """
SELECT lower(trim(carrier)) AS carrier, upper(trim(dest_country)) AS dest_country,
       count(*) AS delivered,
       count(*) FILTER (WHERE CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) <= promised_date) AS on_time,
       count(*) FILTER (WHERE CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) <= promised_date) * 100.0
         / count(*) AS on_time_pct
FROM cur WHERE delivered_at IS NOT NULL AND promised_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_ORDERS_SERVED_SQL = """
SELECT origin_warehouse, CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT shipment_id) AS shipments
FROM shipments WHERE shipped_at IS NOT NULL GROUP BY 1, 2
"""

CARRIER_SCORECARD_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
s AS (SELECT *, lower(trim(carrier)) AS c, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS dd,
             cost_cents IS NOT NULL AND weight_kg IS NOT NULL AND weight_kg > 0 AS costed
      FROM cur WHERE shipped_at IS NOT NULL AND carrier IS NOT NULL)
SELECT c AS carrier, count(*) AS shipments,
       CASE WHEN count(*) FILTER (WHERE dd IS NOT NULL AND promised_date IS NOT NULL) > 0 THEN
         count(*) FILTER (WHERE dd <= promised_date) * 100.0
         / count(*) FILTER (WHERE dd IS NOT NULL AND promised_date IS NOT NULL) END AS on_time_pct,
       count(incident) * 100.0 / count(*) AS incident_pct,
       sum(cost_cents) FILTER (WHERE costed) * 1.0 / sum(weight_kg) FILTER (WHERE costed) AS cost_per_kg
FROM s GROUP BY 1
"""

SELECT_CARRIER_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
fits AS (
  SELECT s.shipment_id, r.rate_id, r.carrier, r.days, r.base_cents + r.cents_per_kg * s.weight_kg AS price_cents
  FROM cur s JOIN carrier_rates r
    ON r.country = upper(trim(s.dest_country)) AND r.service_level = s.service_level
   AND r.min_kg <= s.weight_kg AND (r.max_kg IS NULL OR s.weight_kg < r.max_kg)
   AND r.valid_from <= CAST(s.created_at AT TIME ZONE 'UTC' AS DATE)
   AND (r.valid_to IS NULL OR CAST(s.created_at AT TIME ZONE 'UTC' AS DATE) <= r.valid_to)
),
best AS (
  SELECT * FROM fits
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY price_cents, days, rate_id) = 1
)
SELECT c.shipment_id, b.rate_id, b.carrier, b.days, CAST(b.price_cents AS DOUBLE) AS price_cents
FROM cur c LEFT JOIN best b USING (shipment_id)
"""

RETURN_RATES_SQL = "WITH" + _CURRENT_SHIPMENTS + """
SELECT client_id, upper(trim(dest_country)) AS dest_country, count(*) AS delivered,
       count(*) FILTER (WHERE shipment_id IN (SELECT shipment_id FROM returns)) AS returned,
       count(*) FILTER (WHERE shipment_id IN (SELECT shipment_id FROM returns)) * 100.0 / count(*) AS return_pct
FROM cur WHERE delivered_at IS NOT NULL GROUP BY 1, 2
"""

SHIPMENT_VOLUME_TREND_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
d AS (SELECT origin_warehouse, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM cur),
p AS (
  SELECT 'week' AS grain, origin_warehouse, CAST(date_trunc('week', day) AS DATE) AS period_start FROM d
  UNION ALL
  SELECT 'month', origin_warehouse, CAST(date_trunc('month', day) AS DATE) FROM d
),
v AS (SELECT grain, origin_warehouse, period_start, count(*) AS volume FROM p GROUP BY ALL),
j AS (
  SELECT a.*, b.volume AS prev_volume,
         CASE a.grain WHEN 'week' THEN 7
              ELSE datediff('day', a.period_start, CAST(a.period_start + INTERVAL 1 MONTH AS DATE)) END AS days,
         CASE a.grain WHEN 'week' THEN 7
              ELSE datediff('day', CAST(a.period_start - INTERVAL 1 MONTH AS DATE), a.period_start) END AS prev_days
  FROM v a LEFT JOIN v b
    ON a.grain = b.grain AND a.origin_warehouse = b.origin_warehouse
   AND b.period_start = CASE a.grain WHEN 'week' THEN CAST(a.period_start - INTERVAL 7 DAY AS DATE)
                                     ELSE CAST(a.period_start - INTERVAL 1 MONTH AS DATE) END
)
SELECT grain, origin_warehouse, period_start, volume, prev_volume, volume - prev_volume AS change,
       (volume - prev_volume) * 100.0 / prev_volume AS change_pct, CAST(days AS INTEGER) AS days,
       CASE WHEN prev_volume IS NOT NULL THEN days = prev_days END AS comparable
FROM j
"""

_DISTINCT_MOVES = """
dm AS (SELECT DISTINCT ON (warehouse, move_id) * FROM stock_moves)"""

WASTE_RATE_SQL = "WITH" + _DISTINCT_MOVES + """,
m AS (SELECT warehouse, lower(trim(move_type)) AS t, quantity,
             CAST(date_trunc('month', CAST(moved_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month FROM dm)
SELECT warehouse, month, CAST(coalesce(sum(-quantity), 0) AS BIGINT) AS used_units,
       CAST(coalesce(sum(-quantity) FILTER (WHERE t = 'scrap'), 0) AS BIGINT) AS waste_units,
       CASE WHEN coalesce(sum(-quantity), 0) <> 0 THEN
         coalesce(sum(-quantity) FILTER (WHERE t = 'scrap'), 0) * 100.0 / sum(-quantity) END AS waste_pct
FROM m WHERE t IN ('pick', 'scrap') GROUP BY 1, 2
"""

_MAPPED_MOVES = "WITH" + _DISTINCT_MOVES + """,
mapped AS (
  SELECT c.sku, dm.warehouse, dm.quantity FROM dm JOIN sku_catalog c
    ON (dm.warehouse = 'LAX' AND dm.sku_code = c.lax_code)
    OR (dm.warehouse = 'ZAZ' AND replace(upper(trim(dm.sku_code)), '-', '/') = c.zaz_code)
),
inv AS (
  SELECT sku, warehouse, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS on_hand, count(*) AS moves
  FROM mapped GROUP BY 1, 2
  UNION ALL
  SELECT sku, 'ALL', CAST(coalesce(sum(quantity), 0) AS BIGINT), count(*) FROM mapped GROUP BY 1
)"""

UNIFIED_INVENTORY_SQL = _MAPPED_MOVES + "\nSELECT * FROM inv"

UNMAPPED_SKU_CODES_SQL = "WITH" + _DISTINCT_MOVES + """
SELECT warehouse, sku_code, count(*) AS rows FROM dm
WHERE NOT EXISTS (
  SELECT 1 FROM sku_catalog c
  WHERE (dm.warehouse = 'LAX' AND dm.sku_code = c.lax_code)
     OR (dm.warehouse = 'ZAZ' AND replace(upper(trim(dm.sku_code)), '-', '/') = c.zaz_code))
GROUP BY 1, 2
"""

LOW_STOCK_SQL = _MAPPED_MOVES + """
SELECT c.sku, c.client_id, CAST(coalesce(i.on_hand, 0) AS BIGINT) AS on_hand, c.reorder_point,
       c.reorder_point - coalesce(i.on_hand, 0) AS shortfall
FROM sku_catalog c LEFT JOIN (SELECT * FROM inv WHERE warehouse = 'ALL') i USING (sku)
WHERE c.reorder_point IS NOT NULL AND coalesce(i.on_hand, 0) <= c.reorder_point
"""

INVENTORY_DISCREPANCIES_SQL = "WITH" + _DISTINCT_MOVES + """,
lc AS (
  SELECT warehouse, replace(upper(trim(sku_code)), '-', '/') AS sku_code, counted_at, counted_qty
  FROM stock_counts WHERE counted_qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse, replace(upper(trim(sku_code)), '-', '/')
                             ORDER BY counted_at DESC, count_id DESC) = 1
),
b AS (
  SELECT lc.*, CAST(coalesce((SELECT sum(m.quantity) FROM dm m
                   WHERE m.warehouse = lc.warehouse
                     AND replace(upper(trim(m.sku_code)), '-', '/') = lc.sku_code
                     AND m.moved_at <= lc.counted_at), 0) AS BIGINT) AS book_qty
  FROM lc
)
SELECT *, counted_qty - book_qty AS difference FROM b WHERE counted_qty <> book_qty
"""

DAILY_STOCK_SNAPSHOT_SQL = "WITH" + _DISTINCT_MOVES + """,
d AS (
  SELECT warehouse, replace(upper(trim(sku_code)), '-', '/') AS sku_code,
         CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS day_change
  FROM dm GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(day_change) OVER (PARTITION BY warehouse, sku_code ORDER BY day) AS BIGINT) AS closing_qty
FROM d
"""

# Days of cover: stock up to the latest movement day over the units picked
# on the 28 days ending with it, per day.
STOCK_DAYS_OF_COVER_SQL = "WITH" + _DISTINCT_MOVES + """,
m AS (
  SELECT warehouse, replace(upper(trim(sku_code)), '-', '/') AS sku_code, lower(trim(move_type)) AS t,
         quantity, CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM dm
),
a AS (SELECT max(day) AS as_of FROM m),
g AS (
  SELECT warehouse, sku_code, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS on_hand,
         CAST(coalesce(sum(-quantity) FILTER (WHERE t = 'pick' AND day > as_of - 28), 0) AS BIGINT) AS picked
  FROM m, a WHERE day <= as_of GROUP BY 1, 2
)
SELECT *, picked / 28.0 AS avg_daily_picks,
       CASE WHEN picked > 0 THEN on_hand / (picked / 28.0) END AS days_of_cover
FROM g
"""

STOCKOUT_DAYS_SQL = "WITH s AS (" + DAILY_STOCK_SNAPSHOT_SQL + """),
h AS (
  SELECT *, datediff('day', day, coalesce(lead(day) OVER (PARTITION BY warehouse, sku_code ORDER BY day),
                                          DATE '2026-01-01')) AS held
  FROM s
)
SELECT warehouse, sku_code, CAST(coalesce(sum(held) FILTER (WHERE closing_qty <= 0), 0) AS BIGINT) AS stockout_days,
       min(day) FILTER (WHERE closing_qty <= 0) AS first_stockout
FROM h GROUP BY 1, 2
"""

LIVE_INVENTORY_SQL = "WITH" + _DISTINCT_MOVES + """
SELECT warehouse, replace(upper(trim(sku_code)), '-', '/') AS sku_code,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS on_hand, max(moved_at) AS last_moved_at
FROM dm GROUP BY 1, 2
"""

_CLEAN_SCANS = """
sc AS (SELECT DISTINCT ON (event_id) * FROM tracking_events),
cs AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM sc WHERE status IS NOT NULL)"""

LATEST_TRACKING_STATUS_SQL = "WITH" + _CLEAN_SCANS + """
SELECT tracking_number, arg_max(carrier, (event_ts, event_id)) AS carrier,
       arg_max(status, (event_ts, event_id)) AS status, max(event_ts) AS event_ts, count(*) AS n_scans
FROM cs GROUP BY 1
"""

PARCEL_JOURNEY_TIMES_SQL = "WITH" + _CLEAN_SCANS + """,
p AS (
  SELECT tracking_number, min(event_ts) FILTER (WHERE status = 'picked_up') AS picked,
         min(event_ts) FILTER (WHERE status = 'out_for_delivery') AS out,
         min(event_ts) FILTER (WHERE status = 'delivered') AS delivered
  FROM cs GROUP BY 1
)
SELECT *, (epoch_us(out) - epoch_us(picked)) / 3600000000.0 AS hours_to_out,
       (epoch_us(delivered) - epoch_us(picked)) / 3600000000.0 AS hours_to_deliver
FROM p WHERE picked IS NOT NULL
"""

WINDOWED_SCAN_RATES_SQL = "WITH" + _CLEAN_SCANS + """,
seen AS (
  SELECT *, max(event_ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx
  FROM cs
),
kept AS (SELECT * FROM seen WHERE epoch_us(event_ts) >= epoch_us(mx) - 24 * 3600000000)
SELECT lower(trim(carrier)) AS carrier, time_bucket(INTERVAL 1 HOUR, event_ts AT TIME ZONE 'UTC') AS window_start,
       count(*) AS scans,
       count(*) FILTER (WHERE status IN ('exception', 'returned_to_sender')) AS exceptions,
       count(*) FILTER (WHERE status IN ('exception', 'returned_to_sender')) * 100.0 / count(*) AS exception_pct
FROM kept GROUP BY 1, 2
"""

SCAN_STREAM_DEDUP_SQL = """
SELECT *, CASE WHEN epoch_us(received_at) - epoch_us(event_ts) > 72 * 3600000000 THEN 'late' ELSE 'accepted' END
         AS routed
FROM (SELECT DISTINCT ON (event_id) * FROM tracking_events)
"""

TOP_RETURNS_SQL = """
WITH r AS (
  SELECT c.client_id, r.sku, lower(trim(r.reason)) AS reason
  FROM (SELECT DISTINCT ON (return_id) * FROM returns) r JOIN sku_catalog c ON r.sku = c.sku
),
per_reason AS (SELECT client_id, sku, reason, count(*) AS n FROM r GROUP BY ALL),
per_sku AS (
  SELECT client_id, sku, sum(n) AS returns,
         arg_min(reason, (-n, reason)) FILTER (WHERE reason IS NOT NULL) AS top_reason
  FROM per_reason GROUP BY 1, 2
)
SELECT client_id, CAST(rank AS INTEGER) AS rank, sku, CAST(returns AS BIGINT) AS returns, top_reason FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY returns DESC, sku) AS rank FROM per_sku
) WHERE rank <= 10
"""

APPROVE_RETURNS_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
r AS (SELECT DISTINCT ON (return_id) * FROM returns),
j AS (
  SELECT r.return_id, coalesce(r.client_id, s.client_id) AS client_id,
         datediff('day', CAST(s.delivered_at AT TIME ZONE 'UTC' AS DATE),
                  CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE)) AS age_days,
         s.shipment_id IS NOT NULL AS s_known, s.delivered_at, r.value_cents
  FROM r LEFT JOIN cur s ON r.shipment_id = s.shipment_id
),
k AS (
  SELECT j.*, a.client_id IS NOT NULL AS a_known, a.return_max_age_days AS max_age,
         a.return_max_value_cents AS cap
  FROM j LEFT JOIN accounts a ON j.client_id = a.client_id
),
d AS (
  SELECT return_id, client_id, CAST(age_days AS INTEGER) AS age_days,
    CASE WHEN NOT a_known OR (max_age IS NULL AND cap IS NULL) THEN 'no_rule'
         WHEN NOT s_known OR delivered_at IS NULL THEN 'no_delivery'
         WHEN max_age IS NOT NULL AND age_days > max_age THEN 'too_late'
         WHEN cap IS NOT NULL AND (value_cents IS NULL OR value_cents > cap) THEN 'over_value'
         ELSE 'ok' END AS reason
  FROM k
)
SELECT return_id, client_id, age_days,
       CASE reason WHEN 'too_late' THEN 'reject' WHEN 'ok' THEN 'approve' ELSE 'review' END AS decision, reason
FROM d
"""

TICKET_METRICS_SQL = """
SELECT lower(trim(channel)) AS channel,
       CAST(date_trunc('month', CAST(opened_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS tickets, count(*) FILTER (WHERE resolved_at IS NULL) AS open_tickets,
       avg((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0) FILTER (WHERE resolved_at >= opened_at)
         AS mean_hours_to_resolve,
       avg(satisfaction) FILTER (WHERE satisfaction BETWEEN 1 AND 5) AS avg_satisfaction
FROM (SELECT DISTINCT ON (ticket_id) * FROM tickets) GROUP BY 1, 2
"""

FRUSTRATION_FLAGS_SQL = r"""
WITH lex(token, weight) AS (VALUES
  ('unacceptable', -3), ('inaceptable', -3), ('worst', -3), ('fatal', -2), ('terrible', -2),
  ('never', -1), ('still', -1), ('waiting', -1), ('esperando', -1), ('again', -1), ('otra', -1),
  ('tarde', -1), ('thanks', 2), ('thank', 2), ('gracias', 2)),
t AS (SELECT DISTINCT ON (ticket_id) ticket_id, concat_ws(' ', subject, body) AS text FROM tickets),
tok AS (SELECT ticket_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}]+')) AS token FROM t)
SELECT t.ticket_id, CAST(coalesce(s.score, 0) AS BIGINT) AS score, coalesce(s.score, 0) <= -3 AS flagged
FROM t LEFT JOIN (SELECT ticket_id, sum(weight) AS score FROM tok JOIN lex USING (token) GROUP BY 1) s
  USING (ticket_id)
"""

CLIENT_MONTHLY_REPORT_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
s AS (
  SELECT client_id, CAST(date_trunc('month', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         count(*) AS shipments, count(delivered_at) AS delivered,
         count(*) FILTER (WHERE CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) > promised_date) AS late
  FROM cur GROUP BY 1, 2
),
r AS (
  SELECT client_id, CAST(date_trunc('month', CAST(requested_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         count(*) AS returns
  FROM (SELECT DISTINCT ON (return_id) * FROM returns) WHERE client_id IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT client_id, CAST(date_trunc('month', CAST(opened_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
         count(*) AS tickets, avg(satisfaction) FILTER (WHERE satisfaction BETWEEN 1 AND 5) AS avg_satisfaction
  FROM (SELECT DISTINCT ON (ticket_id) * FROM tickets) WHERE client_id IS NOT NULL GROUP BY 1, 2
)
SELECT client_id, month, coalesce(s.shipments, 0) AS shipments, coalesce(s.delivered, 0) AS delivered,
       coalesce(s.late, 0) AS late, coalesce(r.returns, 0) AS returns, coalesce(t.tickets, 0) AS tickets,
       t.avg_satisfaction
FROM s FULL JOIN r USING (client_id, month) FULL JOIN t USING (client_id, month)
"""

RENEWAL_RISK_SQL = "WITH rep AS (" + CLIENT_MONTHLY_REPORT_SQL + """),
tot AS (SELECT client_id, sum(shipments) AS sh, sum(delivered) AS dl, sum(late) AS lt, sum(returns) AS rt,
               sum(tickets) AS tk FROM rep GROUP BY 1),
c AS (SELECT client_id,
             CASE WHEN dl > 0 THEN lt * 100.0 / dl END AS late_pct,
             CASE WHEN sh > 0 THEN rt * 100.0 / sh END AS return_pct,
             CASE WHEN sh > 0 THEN tk * 100.0 / sh END AS ticket_pct FROM tot)
SELECT *, 0.5 * coalesce(late_pct, 0) + 0.3 * coalesce(return_pct, 0) + 0.2 * coalesce(ticket_pct, 0) AS risk_score
FROM c
"""

CONTRACT_EXPIRY_ALERTS_SQL = r"""
SELECT client_id,
       regexp_replace(name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS name,
       contract_end, CAST(datediff('day', DATE '2025-07-01', contract_end) AS INTEGER) AS days_left,
       CASE WHEN datediff('day', DATE '2025-07-01', contract_end) <= 30 THEN '0-30' ELSE '31-90' END AS band
FROM accounts WHERE datediff('day', DATE '2025-07-01', contract_end) BETWEEN 0 AND 90
"""

EXECUTIVE_KPIS_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
s AS (SELECT *, CASE origin_warehouse WHEN 'LAX' THEN 'US' WHEN 'ZAZ' THEN 'ES' END AS country,
             CAST(date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
             CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS dd FROM cur),
sa AS (SELECT week, country, count(*) AS shipments, sum(coalesce(cost_cents, 0)) AS cost_cents,
              count(*) FILTER (WHERE dd IS NOT NULL AND promised_date IS NOT NULL) AS dl,
              count(*) FILTER (WHERE dd <= promised_date) AS ot
       FROM s GROUP BY GROUPING SETS ((week, country), (week))),
ra AS (SELECT CAST(date_trunc('week', CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
              s.country, count(*) AS returns
       FROM (SELECT DISTINCT ON (return_id) * FROM returns) r JOIN s USING (shipment_id)
       GROUP BY GROUPING SETS ((1, s.country), (1))),
ta AS (SELECT CAST(date_trunc('week', CAST(t.opened_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
              s.country, avg(t.satisfaction) FILTER (WHERE t.satisfaction BETWEEN 1 AND 5) AS avg_satisfaction
       FROM (SELECT DISTINCT ON (ticket_id) * FROM tickets) t JOIN s USING (shipment_id)
       GROUP BY GROUPING SETS ((1, s.country), (1)))
SELECT sa.week, coalesce(sa.country, 'ALL') AS country, sa.shipments, CAST(sa.cost_cents AS BIGINT) AS cost_cents,
       CASE WHEN sa.dl > 0 THEN sa.ot * 100.0 / sa.dl END AS on_time_pct,
       coalesce(ra.returns, 0) AS returns, ta.avg_satisfaction
FROM sa
LEFT JOIN ra ON ra.week = sa.week AND coalesce(ra.country, 'ALL') = coalesce(sa.country, 'ALL')
LEFT JOIN ta ON ta.week = sa.week AND coalesce(ta.country, 'ALL') = coalesce(sa.country, 'ALL')
"""

THRESHOLD_ALERTS_SQL = "WITH k AS (" + EXECUTIVE_KPIS_SQL + """),
m AS (
  SELECT week, country, 'on_time_pct' AS metric, on_time_pct AS value, 90.0 AS lo, NULL AS hi FROM k
  UNION ALL SELECT week, country, 'avg_satisfaction', avg_satisfaction, 3.5, NULL FROM k
  UNION ALL SELECT week, country, 'cost_per_shipment', cost_cents * 1.0 / shipments, NULL, 1500.0 FROM k
  UNION ALL SELECT week, country, 'return_pct', returns * 100.0 / shipments, NULL, 25.0 FROM k
)
SELECT week, country, metric, CAST(value AS DOUBLE) AS value, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi
FROM m WHERE value IS NOT NULL AND ((lo IS NOT NULL AND value < lo) OR (hi IS NOT NULL AND value > hi))
"""

EXTRACT_ORDER_LINES_SQL = r"""
WITH e AS (SELECT DISTINCT ON (email_id) email_id, client_id, body FROM order_emails),
l AS (
  SELECT email_id, client_id, CAST(generate_subscripts(string_split(body, chr(10)), 1) AS INTEGER) AS line_no,
         unnest(string_split(body, chr(10))) AS raw
  FROM e
),
t AS (
  SELECT *, regexp_replace(regexp_replace(raw, '\r$', ''),
     '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
     '', 'g') AS s
  FROM l
),
p AS (
  SELECT email_id, client_id, line_no,
    CASE WHEN regexp_full_match(s, '- +SKU +([0-9]+) +x +([0-9]+)') THEN regexp_extract(s, '^- +SKU +([0-9]+) +x +([0-9]+)$', ['a', 'b'])
         WHEN regexp_full_match(s, '([0-9]+);([0-9]+);.*') THEN regexp_extract(s, '^([0-9]+);([0-9]+);', ['a', 'b'])
         WHEN regexp_full_match(s, 'Ref\. +([0-9]+) +Cantidad: +([0-9]+)') THEN regexp_extract(s, '^Ref\. +([0-9]+) +Cantidad: +([0-9]+)$', ['a', 'b'])
         WHEN regexp_full_match(s, 'Item +#([0-9]+) +\(qty +([0-9]+)\)') THEN regexp_extract(s, '^Item +#([0-9]+) +\(qty +([0-9]+)\)$', ['a', 'b'])
    END AS m
  FROM t
),
hits AS (
  SELECT email_id, client_id, line_no, TRY_CAST(m.a AS BIGINT) AS sku, TRY_CAST(m.b AS BIGINT) AS quantity
  FROM p WHERE m IS NOT NULL AND TRY_CAST(m.a AS BIGINT) IS NOT NULL AND TRY_CAST(m.b AS BIGINT) IS NOT NULL
)
SELECT * FROM hits
UNION ALL
SELECT email_id, client_id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM e WHERE email_id NOT IN (SELECT email_id FROM hits)
"""

SHIPMENT_UPSERT_SQL = "WITH" + _CURRENT_SHIPMENTS + "\nSELECT * FROM cur"

TICKET_PARCEL_ANSWERS_SQL = "WITH" + _CURRENT_SHIPMENTS + """,
t AS (SELECT DISTINCT ticket_id, shipment_id, opened_at FROM tickets),
s AS (
  SELECT t.ticket_id, lower(trim(e.status)) AS status, e.event_ts AS status_at
  FROM t JOIN cur USING (shipment_id)
  JOIN tracking_events e ON e.tracking_number = cur.tracking_number AND e.received_at <= t.opened_at AND e.status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY e.event_ts DESC, e.event_id DESC) = 1
),
r AS (
  SELECT t.ticket_id, r.return_id
  FROM t JOIN returns r ON r.shipment_id = t.shipment_id AND r.requested_at <= t.opened_at
  QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY r.requested_at DESC, r.return_id DESC) = 1
),
a AS (""" + APPROVE_RETURNS_SQL + """)
SELECT t.ticket_id, s.status, s.status_at, r.return_id, a.decision AS return_decision
FROM t LEFT JOIN s USING (ticket_id) LEFT JOIN r USING (ticket_id) LEFT JOIN a ON a.return_id = r.return_id
"""

STALLED_PARCELS_SQL = """
WITH scan AS (
  SELECT tracking_number, event_ts, arg_max(coalesce(lower(trim(status)), ''), event_id) AS status,
         bool_or(coalesce(lower(trim(status)) IN ('delivered', 'returned_to_sender'), false)) AS final
  FROM tracking_events GROUP BY ALL
),
s AS (
  SELECT *, lead(event_ts) OVER w AS resumed_at, bool_or(final) OVER w AS ended
  FROM scan WINDOW w AS (PARTITION BY tracking_number ORDER BY event_ts)
)
SELECT tracking_number, event_ts AS last_scan_at, nullif(status, '') AS last_status, resumed_at
FROM s
WHERE NOT ended AND (resumed_at IS NULL OR resumed_at > event_ts + INTERVAL 72 HOUR)
  AND event_ts + INTERVAL 72 HOUR <= (SELECT max(event_ts) FROM tracking_events)
"""

HUB_DWELL_TIMES_SQL = """
WITH next AS (
  SELECT tracking_number, event_ts, lead(event_ts) OVER (PARTITION BY tracking_number ORDER BY event_ts) AS after
  FROM (SELECT DISTINCT tracking_number, event_ts FROM tracking_events)
),
w AS (
  SELECT hub, CAST(date_trunc('week', CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
         (epoch_us(after) - epoch_us(event_ts)) / 3600000000.0 AS hours
  FROM (SELECT DISTINCT tracking_number, upper(trim(location)) AS hub, event_ts FROM tracking_events) JOIN next USING (tracking_number, event_ts)
  WHERE hub <> '' AND after IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY hub, week ORDER BY hours) AS i, count(*) OVER (PARTITION BY hub, week) AS n FROM w)
SELECT hub, week, count(*) AS waits, avg(hours) AS mean_hours, min(hours) FILTER (WHERE i * 10 >= n * 9) AS p90_hours
FROM r GROUP BY 1, 2
"""

STOCK_AGE_SQL = """
WITH m AS (
  SELECT DISTINCT warehouse, move_id, replace(upper(trim(sku_code)), '-', '/') AS sku_code, quantity, moved_at
  FROM stock_moves WHERE quantity IS NOT NULL
),
h AS (SELECT warehouse, sku_code, sum(quantity) AS on_hand FROM m GROUP BY 1, 2),
i AS (
  SELECT *, sum(quantity) OVER (PARTITION BY warehouse, sku_code ORDER BY moved_at DESC, move_id DESC ROWS UNBOUNDED PRECEDING) - quantity AS newer
  FROM m WHERE quantity > 0
)
SELECT warehouse, move_id, sku_code, moved_at AS received_at, CAST(least(quantity, on_hand - newer) AS BIGINT) AS units_left,
       CAST((SELECT CAST(max(moved_at) AT TIME ZONE 'UTC' AS DATE) FROM stock_moves) - CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS INT) AS age_days
FROM i JOIN h USING (warehouse, sku_code) WHERE on_hand > newer
"""

DELIVERY_RECONCILIATION_SQL = """
WITH s AS (
  SELECT shipment_id, tracking_number, delivered_at AS registered_at
  FROM (SELECT DISTINCT shipment_id, updated_at, tracking_number, delivered_at FROM shipments)
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1
),
d AS (SELECT tracking_number, min(event_ts) AS scanned_at FROM tracking_events WHERE lower(trim(status)) = 'delivered' GROUP BY 1)
SELECT shipment_id, tracking_number,
       CASE WHEN registered_at IS NULL THEN 'not_registered' WHEN scanned_at IS NULL THEN 'not_scanned' ELSE 'other_day' END AS conflict,
       registered_at, scanned_at
FROM s LEFT JOIN d USING (tracking_number)
WHERE tracking_number IS NOT NULL
  AND CAST(registered_at AT TIME ZONE 'UTC' AS DATE) IS DISTINCT FROM CAST(scanned_at AT TIME ZONE 'UTC' AS DATE)
"""

# Every order against every day's end.
WAREHOUSE_BACKLOG_SQL = """
WITH s AS (
  SELECT DISTINCT s.shipment_id, origin_warehouse, epoch_us(created_at) AS c, epoch_us(shipped_at) AS s, epoch_us(picked_at) AS p
  FROM shipments s LEFT JOIN shipment_handling h ON s.shipment_id = h.shipment_id AND s.updated_at = h.updated_at
  WHERE (s.shipment_id, s.updated_at) IN (SELECT (shipment_id, max(updated_at)) FROM shipments GROUP BY shipment_id)
),
g AS (
  SELECT origin_warehouse, unnest(range(min(c) // 86400000000, greatest(max(c), max(s)) // 86400000000 + 1)) AS n FROM s GROUP BY 1
),
d AS (SELECT *, n * 86400000000 AS b, (n + 1) * 86400000000 AS e FROM g)
SELECT origin_warehouse, DATE '1970-01-01' + CAST(n AS INT) AS day,
       count(*) FILTER (WHERE c >= b AND c < e) AS received,
       count(*) FILTER (WHERE s >= b AND s < e) AS dispatched,
       count(*) FILTER (WHERE c < e AND (s IS NULL OR s >= e) AND (p IS NULL OR p >= e)) AS to_pick,
       count(*) FILTER (WHERE c < e AND (s IS NULL OR s >= e) AND p < e) AS to_dispatch,
       (e - min(c) FILTER (WHERE c < e AND (s IS NULL OR s >= e))) / 3600000000.0 AS oldest_hours
FROM d JOIN s USING (origin_warehouse) GROUP BY origin_warehouse, n, e
"""
