-- Per (event, file) read shares and missing share, rounded half away from zero to one place.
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
c AS (
  SELECT utility_account_id, event_id, source_file,
         24 * count(DISTINCT meter_id) AS e, count(*) AS a
  FROM d GROUP BY utility_account_id, event_id, source_file
),
m AS (
  SELECT d.event_id, d.source_file, d.utility_account_id, d.meter_id,
         count(*) AS n,
         count(*) FILTER (WHERE d.data_quality_flag = 'A') AS na,
         count(*) FILTER (WHERE d.data_quality_flag = 'E') AS ne,
         max(c.e) AS e, max(c.a) AS a
  FROM d JOIN c USING (utility_account_id, event_id, source_file)
  GROUP BY d.event_id, d.source_file, d.utility_account_id, d.meter_id
),
f AS (
  SELECT event_id, source_file, sum(n) AS n, sum(na) AS na, sum(ne) AS ne, sum(e) AS e, sum(a) AS a
  FROM m GROUP BY event_id, source_file
),
p AS (
  SELECT *,
         CASE WHEN n <> 0 THEN 100.0::DOUBLE * na / n END AS pa,
         CASE WHEN n <> 0 THEN 100.0::DOUBLE * ne / n END AS pe,
         CASE WHEN e <> 0 THEN 100.0::DOUBLE * (e - a) / e END AS pm
  FROM f
)
SELECT event_id, source_file,
       CAST(n AS BIGINT) AS total_interval_rows,
       CAST(na AS BIGINT) AS actual_reads,
       CAST(ne AS BIGINT) AS estimated_reads,
       CAST(e - a AS BIGINT) AS total_missing_intervals,
       sign(pa) * floor(abs(pa) * 10 + 0.5) / 10 + 0.0 AS pct_actual,
       sign(pe) * floor(abs(pe) * 10 + 0.5) / 10 + 0.0 AS pct_estimated,
       sign(pm) * floor(abs(pm) * 10 + 0.5) / 10 + 0.0 AS pct_missing,
       CAST(CASE WHEN pm > 5.0 THEN 1 ELSE 0 END AS INTEGER) AS needs_manual_followup
FROM p
