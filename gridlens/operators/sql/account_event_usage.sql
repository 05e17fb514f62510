-- Pre-event against in-event kWh and kW per account and event, error rows excluded.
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
SELECT * FROM usage
