-- Customers with shared-email flag and repaired account numbers (padded to 7 when all digits and shorter).
WITH a AS (
  SELECT *, replace(regexp_replace(utility_account_number, '^\s+|\s+$', '', 'g'), '.0', '') AS acct
  FROM crm_customers
),
shared AS (
  SELECT email FROM crm_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
)
SELECT customer_id, full_name, a.email, address, city, state, zip,
       CASE WHEN regexp_full_match(acct, '[0-9]+') AND length(acct) < 7 THEN lpad(acct, 7, '0') ELSE acct END
         AS utility_account_number,
       utility_name, created_at,
       shared.email IS NOT NULL AS duplicate_customer_flag
FROM a LEFT JOIN shared ON a.email = shared.email
