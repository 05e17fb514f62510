-- Per event: delivered over called MW beside customers enrolled by the event date and now active.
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
ev AS (
  SELECT e.*, try_strptime(e.event_date, '%Y-%m-%d')::DATE AS d, p.program_name
  FROM dr_events e JOIN programs p ON p.program_id = e.program_id
  WHERE EXISTS (SELECT 1 FROM crm_enrollments x WHERE x.program_id = e.program_id)
),
counts AS (
  SELECT ev.event_id,
         count(DISTINCT eu.customer_id) AS enrolled,
         count(DISTINCT eu.customer_id) FILTER (WHERE eu.status = 'active') AS responded
  FROM ev JOIN eu ON eu.program_id = ev.program_id AND CAST(eu.utc_ts AS DATE) <= ev.d
  GROUP BY ev.event_id
),
j AS (
  SELECT ev.*, coalesce(counts.enrolled, 0) AS enrolled, coalesce(counts.responded, 0) AS responded,
         CASE WHEN ev.mw_called <> 0 THEN 100.0::DOUBLE * ev.mw_delivered / ev.mw_called END AS perf,
         CASE WHEN coalesce(counts.enrolled, 0) <> 0 THEN 100.0::DOUBLE * counts.responded / counts.enrolled END AS resp
  FROM ev LEFT JOIN counts USING (event_id)
)
SELECT event_id, d AS event_date, iso_market, event_type, program_name, mw_called, mw_delivered,
       sign(perf) * floor(abs(perf) * 10 + 0.5) / 10 + 0.0 AS performance_pct,
       CAST(enrolled AS BIGINT) AS enrolled_customers,
       CAST(responded AS BIGINT) AS responded_customers,
       sign(resp) * floor(abs(resp) * 10 + 0.5) / 10 + 0.0 AS customer_response_pct,
       temperature_f
FROM j
