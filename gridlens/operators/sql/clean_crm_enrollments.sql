-- Enrollments with capacity as a plain number once kW is removed, and the UTC date of the enrollment.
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
cap AS (
  SELECT *, regexp_replace(regexp_replace(capacity_kw, '(?i)kw', '', 'g'), '^\s+|\s+$', '', 'g') AS c FROM eu
)
SELECT enrollment_id, customer_id, program_id, partner_id, CAST(utc_ts AS DATE) AS enrolled_date, status,
       CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(c AS DOUBLE) END AS capacity_kw,
       notes
FROM cap
