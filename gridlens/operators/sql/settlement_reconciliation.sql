-- Revenue per usage row, matched customer and enrollment in the event's program.
WITH d AS (
  SELECT utility_account_id, meter_id, interval_start_local, interval_start_utc, usage_kwh,
         data_quality_flag, event_id, is_event_window, source_file, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY utility_account_id, interval_start_local, usage_kwh
      ORDER BY source_file NULLS LAST, meter_id NULLS LAST, interval_start_utc NULLS LAST,
               data_quality_flag NULLS LAST, event_id NULLS LAST, received_at NULLS LAST,
               is_event_window NULLS LAST) AS rn
    FROM interval_reads) AS ranked
  WHERE rn = 1
),
u AS (
  SELECT utility_account_id, event_id,
         coalesce(sum(CAST(usage_kwh AS DECIMAL(38,6))) FILTER (WHERE is_event_window = 0), 0) AS baseline_kwh,
         coalesce(sum(CAST(usage_kwh AS DECIMAL(38,6))) FILTER (WHERE is_event_window = 1), 0) AS event_kwh,
         count(*) FILTER (WHERE is_event_window = 0) AS nb,
         count(*) FILTER (WHERE is_event_window = 1) AS ne
  FROM d
  WHERE NOT coalesce(usage_kwh < 0, false)
  GROUP BY utility_account_id, event_id
),
usage AS (
  SELECT utility_account_id, event_id, CAST(baseline_kwh AS DOUBLE) AS baseline_kwh, CAST(event_kwh AS DOUBLE) AS event_kwh,
         CASE WHEN nb > 0 THEN CAST(baseline_kwh AS DOUBLE) / (nb * 0.25) END AS baseline_kw,
         CASE WHEN ne > 0 THEN CAST(event_kwh AS DOUBLE) / (ne * 0.25) END AS event_kw,
         CASE WHEN nb > 0 AND ne > 0 THEN CAST(baseline_kwh AS DOUBLE) / (nb * 0.25) - CAST(event_kwh AS DOUBLE) / (ne * 0.25) END AS kw_reduced
  FROM u
)
, m AS (
  SELECT u.*, c.customer_id, c.full_name, c.utility_name
  FROM usage u
  JOIN crm_customers c
    ON c.utility_account_number = u.utility_account_id
    OR ltrim(c.utility_account_number, '0') = ltrim(u.utility_account_id, '0')
  WHERE u.baseline_kw IS NOT NULL AND u.event_kw IS NOT NULL
)
SELECT m.event_id, try_strptime(e.event_date, '%Y-%m-%d')::DATE AS event_date, m.customer_id, m.full_name,
       m.utility_account_id, m.utility_name, p.program_name,
       sign(m.baseline_kwh) * floor(abs(m.baseline_kwh) * 1000 + 0.5) / 1000 + 0.0 AS baseline_kwh,
       sign(m.event_kwh) * floor(abs(m.event_kwh) * 1000 + 0.5) / 1000 + 0.0 AS event_kwh,
       sign(m.baseline_kw) * floor(abs(m.baseline_kw) * 1000 + 0.5) / 1000 + 0.0 AS baseline_kw,
       sign(m.event_kw) * floor(abs(m.event_kw) * 1000 + 0.5) / 1000 + 0.0 AS event_kw,
       sign(m.kw_reduced) * floor(abs(m.kw_reduced) * 1000 + 0.5) / 1000 + 0.0 AS reduction_kw,
       sign(m.kw_reduced * p.capacity_rate_per_kw) * floor(abs(m.kw_reduced * p.capacity_rate_per_kw) * 100 + 0.5) / 100 + 0.0
         AS revenue_usd,
       CAST(CASE WHEN m.kw_reduced < 0 THEN 1 ELSE 0 END AS INTEGER) AS negative_reduction_flag
FROM m
JOIN dr_events e ON e.event_id = m.event_id
JOIN crm_enrollments en ON en.customer_id = m.customer_id AND en.program_id = e.program_id
JOIN programs p ON p.program_id = e.program_id
