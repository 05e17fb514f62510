-- Rows, first and last day, and sorted distinct markets of the grid-demand table.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       min(period) AS first_period,
       max(period) AS last_period,
       array_to_string(list_sort(list_distinct(list(iso_market))), ', ') AS markets
FROM grid_demand
