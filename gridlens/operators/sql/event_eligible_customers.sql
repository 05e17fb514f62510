-- Customers with an active enrollment dated (UTC) on or before an event of the same program.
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
)
SELECT DISTINCT c.customer_id
FROM crm_customers c
WHERE EXISTS (
  SELECT 1 FROM eu JOIN dr_events e ON e.program_id = eu.program_id
  WHERE eu.customer_id = c.customer_id AND eu.status = 'active'
    AND CAST(eu.utc_ts AS DATE) <= try_strptime(e.event_date, '%Y-%m-%d')::DATE
)
