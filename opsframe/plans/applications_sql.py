"""Reference SQL (DuckDB dialect) for the application jobs.

Each constant states, over the tables registered as views under their own
names, what one job returns; tests compare the Spark job with it.  The
shared rule codes restate the form rules independently of the Spark code:
RE2 patterns, ``trim`` on the form's white-space set, UTF-16 lengths.
"""

# One row per application with the code (required / invalid / NULL) of
# each of the fifteen fields.
APPLICATION_RULE_CODES_SQL = r"""
WITH ws AS (
  SELECT '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]' AS c
),
trimmed AS (
  SELECT a.*,
    regexp_replace(a.fullName, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_fullName,
    regexp_replace(a.jobTitle, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_jobTitle,
    regexp_replace(a.email, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_email,
    regexp_replace(a.phone, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_phone,
    regexp_replace(a.companyName, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_companyName,
    regexp_replace(a.country, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_country,
    regexp_replace(a.warehouseCount, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_warehouseCount,
    regexp_replace(a.website, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_website,
    regexp_replace(a.monthlyShipments, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_monthlyShipments,
    regexp_replace(a.returnsRate, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_returnsRate,
    regexp_replace(a.goLiveDate, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_goLiveDate,
    regexp_replace(a.priority, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_priority,
    regexp_replace(a.mainPain, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS t_mainPain,
    ws.c AS wsc
  FROM applications a, ws
),
units AS (
  SELECT *,
    regexp_replace(t_fullName, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_fullName,
    regexp_replace(t_jobTitle, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_jobTitle,
    regexp_replace(t_email, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_email,
    regexp_replace(t_phone, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_phone,
    regexp_replace(t_companyName, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_companyName,
    regexp_replace(t_mainPain, '[\x{10000}-\x{10FFFF}]', chr(65533) || chr(65533), 'g') AS u_mainPain,
    CASE WHEN regexp_full_match(t_warehouseCount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_warehouseCount AS DOUBLE) END AS n_warehouseCount,
    CASE WHEN regexp_full_match(t_monthlyShipments, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_monthlyShipments AS DOUBLE) END AS n_monthlyShipments,
    CASE WHEN regexp_full_match(t_returnsRate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(t_returnsRate AS DOUBLE) END AS n_returnsRate
  FROM trimmed
),
codes AS (
  SELECT application_id,
    CASE WHEN coalesce(t_fullName, '') = '' THEN 'required'
         WHEN NOT regexp_full_match(u_fullName, '[A-Za-z\x{00C0}-\x{00FF}' || substr(wsc, 2, length(wsc) - 2) || '''\-]{3,}') THEN 'invalid' END AS c_fullName,
    CASE WHEN coalesce(t_jobTitle, '') = '' THEN 'required'
         WHEN length(u_jobTitle) < 2 THEN 'invalid' END AS c_jobTitle,
    CASE WHEN coalesce(t_email, '') = '' THEN 'required'
         WHEN NOT regexp_full_match(u_email, '[^' || substr(wsc, 2, length(wsc) - 2) || '@]+@[^' || substr(wsc, 2, length(wsc) - 2) || '@]+\.[^' || substr(wsc, 2, length(wsc) - 2) || '@]{2,}') THEN 'invalid' END AS c_email,
    CASE WHEN coalesce(t_phone, '') = '' THEN 'required'
         WHEN NOT regexp_full_match(u_phone, '\+?[0-9' || substr(wsc, 2, length(wsc) - 2) || '()\-]{7,20}') THEN 'invalid' END AS c_phone,
    CASE WHEN coalesce(t_companyName, '') = '' THEN 'required'
         WHEN length(u_companyName) < 2 THEN 'invalid' END AS c_companyName,
    CASE WHEN coalesce(t_country, '') = '' THEN 'required'
         WHEN country NOT IN ('US', 'ES', 'BOTH') THEN 'invalid' END AS c_country,
    CASE WHEN coalesce(t_warehouseCount, '') = '' THEN 'required'
         WHEN NOT coalesce(n_warehouseCount BETWEEN 1 AND 50 AND n_warehouseCount = floor(n_warehouseCount), false) THEN 'invalid' END AS c_warehouseCount,
    CASE WHEN coalesce(t_website, '') = '' THEN NULL
         WHEN NOT regexp_matches(t_website, '^https?://[^\n\r\x{2028}\x{2029}]+\.[^\n\r\x{2028}\x{2029}]+') THEN 'invalid' END AS c_website,
    CASE WHEN coalesce(t_monthlyShipments, '') = '' THEN 'required'
         WHEN NOT coalesce(n_monthlyShipments BETWEEN 100 AND 2000000, false) THEN 'invalid' END AS c_monthlyShipments,
    CASE WHEN coalesce(t_returnsRate, '') = '' THEN 'required'
         WHEN NOT coalesce(n_returnsRate BETWEEN 0 AND 100, false) THEN 'invalid' END AS c_returnsRate,
    CASE WHEN coalesce(t_goLiveDate, '') = '' THEN 'required'
         WHEN NOT coalesce(regexp_full_match(t_goLiveDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND TRY_CAST(t_goLiveDate AS DATE) >= CAST(submitted_at AT TIME ZONE 'UTC' AS DATE), false)
         THEN 'invalid' END AS c_goLiveDate,
    CASE WHEN coalesce(t_priority, '') = '' THEN 'required'
         WHEN priority NOT IN ('alta', 'media', 'baja') THEN 'invalid' END AS c_priority,
    CASE WHEN coalesce(t_mainPain, '') = '' THEN 'required'
         WHEN length(u_mainPain) < 20 THEN 'invalid' END AS c_mainPain,
    CASE WHEN NOT coalesce(privacyAccepted, false) THEN 'required' END AS c_privacyAccepted,
    CASE WHEN coalesce(len(services), 0) = 0 THEN 'required' END AS c_services
  FROM units
),
long AS (
  SELECT application_id, field, code, pos FROM codes
  CROSS JOIN LATERAL (VALUES
    ('fullName', c_fullName, 1), ('jobTitle', c_jobTitle, 2), ('email', c_email, 3),
    ('phone', c_phone, 4), ('companyName', c_companyName, 5), ('country', c_country, 6),
    ('warehouseCount', c_warehouseCount, 7), ('website', c_website, 8),
    ('monthlyShipments', c_monthlyShipments, 9), ('returnsRate', c_returnsRate, 10),
    ('goLiveDate', c_goLiveDate, 11), ('priority', c_priority, 12), ('mainPain', c_mainPain, 13),
    ('privacyAccepted', c_privacyAccepted, 14), ('services', c_services, 15)
  ) v(field, code, pos)
)
"""

VALIDATE_APPLICATIONS_SQL = APPLICATION_RULE_CODES_SQL + """
SELECT application_id, CAST(count(code) AS INTEGER) AS n_errors, count(code) = 0 AS is_valid
FROM long GROUP BY application_id
"""

APPLICATION_VIOLATIONS_SQL = APPLICATION_RULE_CODES_SQL + """
SELECT application_id, field, code FROM long WHERE code IS NOT NULL
"""

REJECTION_REASONS_SUMMARY_SQL = APPLICATION_RULE_CODES_SQL + """
SELECT field, code, CAST(count(*) AS BIGINT) AS failures,
       count(*) * 100.0 / (SELECT count(*) FROM applications) AS share_pct
FROM long WHERE code IS NOT NULL GROUP BY field, code
"""

FIRST_INVALID_FIELD_SQL = APPLICATION_RULE_CODES_SQL + """
SELECT application_id, arg_min(CASE WHEN code IS NOT NULL AND field <> 'services' THEN field END,
                               CASE WHEN code IS NOT NULL AND field <> 'services' THEN pos END) AS first_field
FROM long GROUP BY application_id
"""

SPLIT_VALID_APPLICATIONS_SQL = APPLICATION_RULE_CODES_SQL + """,
routed AS (
  SELECT application_id,
         CASE WHEN count(code) = 0 THEN 'accepted' ELSE 'rejected' END AS outcome,
         coalesce(list(field ORDER BY pos) FILTER (WHERE code IS NOT NULL), []) AS errors
  FROM long GROUP BY application_id
)
SELECT a.*, r.outcome, r.errors FROM applications a JOIN routed r USING (application_id)
"""

RULE_REQUIRED_CHECK_SQL = APPLICATION_RULE_CODES_SQL + """
SELECT c.application_id,
       CASE WHEN coalesce(t.t_jobTitle, '') = '' THEN 'required' END AS job_title_code,
       CAST(NULL AS VARCHAR) AS website_code
FROM codes c JOIN trimmed t USING (application_id)
"""

RULE_PATTERN_CHECK_SQL = APPLICATION_RULE_CODES_SQL + "SELECT application_id, c_email AS code FROM codes"
RULE_MIN_LENGTH_CHECK_SQL = APPLICATION_RULE_CODES_SQL + "SELECT application_id, c_mainPain AS code FROM codes"
RULE_ONE_OF_CHECK_SQL = APPLICATION_RULE_CODES_SQL + "SELECT application_id, c_country AS code FROM codes"
RULE_INTEGER_RANGE_CHECK_SQL = APPLICATION_RULE_CODES_SQL + \
    "SELECT application_id, c_warehouseCount AS code FROM codes"
RULE_NUMBER_RANGE_CHECK_SQL = APPLICATION_RULE_CODES_SQL + \
    "SELECT application_id, c_returnsRate AS code FROM codes"
RULE_NOT_BEFORE_CHECK_SQL = APPLICATION_RULE_CODES_SQL + "SELECT application_id, c_goLiveDate AS code FROM codes"
RULE_ACCEPTED_CHECK_SQL = APPLICATION_RULE_CODES_SQL + \
    "SELECT application_id, c_privacyAccepted AS code FROM codes"
RULE_ANY_SELECTED_CHECK_SQL = APPLICATION_RULE_CODES_SQL + "SELECT application_id, c_services AS code FROM codes"
