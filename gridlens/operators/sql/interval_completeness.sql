-- Expected (24 per distinct meter) and delivered reads per (account, event, file) after dedup.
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
)
SELECT utility_account_id, event_id, source_file,
       CAST(24 * count(DISTINCT meter_id) AS BIGINT) AS intervals_expected,
       CAST(count(*) AS BIGINT) AS intervals_actual
FROM d
GROUP BY utility_account_id, event_id, source_file
