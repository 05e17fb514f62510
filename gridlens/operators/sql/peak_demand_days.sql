-- Every grid row with its market's summer 90th percentile (linear interpolation) and the peak flag.
WITH t AS (
  SELECT iso_market, quantile_cont(demand_mwh, 0.9) AS peak_threshold
  FROM grid_demand
  WHERE demand_mwh IS NOT NULL AND period BETWEEN DATE '2024-06-01' AND DATE '2024-09-30'
  GROUP BY iso_market
)
SELECT g.period, g.iso_market, g.demand_mwh, t.peak_threshold,
       coalesce(g.demand_mwh >= t.peak_threshold, false) AS is_peak
FROM grid_demand g LEFT JOIN t ON g.iso_market IS NOT DISTINCT FROM t.iso_market
