-- Exact distinct accounts and meters per event (the approximation must match these below 100).
SELECT event_id,
       CAST(count(DISTINCT utility_account_id) AS DOUBLE) AS approx_accounts,
       CAST(count(DISTINCT meter_id) AS DOUBLE) AS approx_meters
FROM interval_reads GROUP BY event_id
