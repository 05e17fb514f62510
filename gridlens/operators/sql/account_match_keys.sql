-- Exact, ten-digit padded and zero-stripped account keys per customer, repeats dropped.
WITH b AS (
  SELECT customer_id, replace(trim(utility_account_number, E' \t\n\r'), '.0', '') AS exact
  FROM crm_customers
),
k AS (
  SELECT customer_id, exact,
         CASE WHEN regexp_full_match(exact, '[0-9]+') AND length(exact) < 10 THEN lpad(exact, 10, '0') ELSE exact END
           AS padded10,
         CASE WHEN ltrim(exact, '0') = '' THEN '0' ELSE ltrim(exact, '0') END AS stripped
  FROM b WHERE exact IS NOT NULL AND exact <> ''
)
SELECT customer_id, 'exact' AS match_type, exact AS match_key FROM k
UNION ALL
SELECT customer_id, 'padded10', padded10 FROM k WHERE padded10 <> exact
UNION ALL
SELECT customer_id, 'stripped', stripped FROM k WHERE stripped <> exact AND stripped <> padded10
