-- Events on a peak day (90th percentile over all days of the market) out of all events.
WITH t AS (
  SELECT iso_market, quantile_cont(demand_mwh, 0.9) AS thr
  FROM grid_demand WHERE demand_mwh IS NOT NULL GROUP BY iso_market
),
peak AS (
  SELECT g.period, g.iso_market FROM grid_demand g JOIN t USING (iso_market) WHERE g.demand_mwh >= t.thr
)
SELECT CAST(count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM peak p
         WHERE p.period = try_strptime(e.event_date, '%Y-%m-%d')::DATE AND p.iso_market = e.iso_market)) AS BIGINT)
         AS peak_events,
       CAST(count(*) AS BIGINT) AS total_events
FROM dr_events e
