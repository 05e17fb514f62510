-- Six independent stage counts over customers left-joined to enrollments, as of 2025-03-01.
WITH en AS (
  SELECT *, regexp_replace(enrolled_date, '^\s+|\s+$', '', 'g') AS t FROM crm_enrollments
),
ep AS (
  SELECT *, regexp_extract(t, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS off,
         try_cast(regexp_replace(t, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS loc
  FROM en
),
eu AS (
  SELECT enrollment_id, customer_id, program_id, partner_id, status, capacity_kw, notes,
         CASE WHEN off = '' OR off = 'Z' THEN loc
              ELSE loc - to_minutes((CASE WHEN off[1] = '-' THEN -1 ELSE 1 END)
                                    * (CAST(replace(off, ':', '')[2:3] AS INTEGER) * 60
                                       + CAST(replace(off, ':', '')[4:5] AS INTEGER)))
         END AS utc_ts
  FROM ep
),
eligible AS (
  SELECT DISTINCT eu.customer_id
  FROM eu JOIN dr_events e ON e.program_id = eu.program_id
  WHERE eu.status = 'active' AND CAST(eu.utc_ts AS DATE) <= try_strptime(e.event_date, '%Y-%m-%d')::DATE
),
base AS (
  SELECT c.customer_id, c.utility_account_number, eu.enrollment_id, eu.status, eu.utc_ts,
         el.customer_id IS NOT NULL AS is_eligible
  FROM crm_customers c
  LEFT JOIN eu ON eu.customer_id = c.customer_id
  LEFT JOIN eligible el ON el.customer_id = c.customer_id
),
s AS (
  SELECT 1 AS stage_order, 'lead_captured' AS stage, count(*) AS n FROM base
  UNION ALL SELECT 2, 'utility_data_authorized',
    count(*) FILTER (WHERE utility_account_number IS NOT NULL
                     AND regexp_replace(utility_account_number, '^\s+|\s+$', '', 'g') <> '') FROM base
  UNION ALL SELECT 3, 'market_registered', count(*) FILTER (WHERE enrollment_id IS NOT NULL) FROM base
  UNION ALL SELECT 4, 'active_enrolled', count(*) FILTER (WHERE status = 'active') FROM base
  UNION ALL SELECT 5, 'event_participated', count(*) FILTER (WHERE is_eligible) FROM base
  UNION ALL SELECT 6, 'retained_12mo',
    count(*) FILTER (WHERE status = 'active' AND utc_ts <= TIMESTAMP '2025-03-01 00:00:00' - INTERVAL 365 DAY) FROM base
),
m AS (SELECT *, max(n) OVER () AS top FROM s)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(n AS BIGINT) AS customer_count,
       CASE WHEN top <> 0 THEN sign(100.0::DOUBLE * n / top) * floor(abs(100.0::DOUBLE * n / top) * 10 + 0.5) / 10 + 0.0 END
         AS pct_of_leads
FROM m
