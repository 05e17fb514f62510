-- One row per (account, local start, kWh); the first copy by file, meter, UTC start, flag, event, arrival.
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
