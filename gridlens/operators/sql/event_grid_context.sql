-- Each event with its market's demand and summer peak flag on the event day.
WITH t AS (
  SELECT iso_market, quantile_cont(demand_mwh, 0.9) AS peak_threshold
  FROM grid_demand
  WHERE demand_mwh IS NOT NULL AND period BETWEEN DATE '2024-06-01' AND DATE '2024-09-30'
  GROUP BY iso_market
),
pk AS (
  SELECT g.period, g.iso_market, g.demand_mwh, coalesce(g.demand_mwh >= t.peak_threshold, false) AS is_peak
  FROM grid_demand g LEFT JOIN t ON g.iso_market IS NOT DISTINCT FROM t.iso_market
),
ctx AS (
  SELECT e.event_id, try_strptime(e.event_date, '%Y-%m-%d')::DATE AS event_date, e.iso_market,
         pk.demand_mwh AS grid_demand_at_event_mwh, pk.is_peak AS was_peak_demand_day
  FROM dr_events e
  LEFT JOIN pk ON pk.period = try_strptime(e.event_date, '%Y-%m-%d')::DATE AND pk.iso_market = e.iso_market
)
SELECT * FROM ctx
