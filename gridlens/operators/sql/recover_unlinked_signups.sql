-- CRM customers whose email or mistyped account agrees with a sign-up that matched nobody, by comparing all accounts.
WITH p AS (
  SELECT DISTINCT replace(device_serial, '_', '-') AS device_serial, lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS email,
         replace(regexp_replace(coalesce(utility_account_id, ''), '^\s+|\s+$', '', 'g'), '.0', '') AS a
  FROM portal_signups
), c AS (
  SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
         replace(regexp_replace(coalesce(utility_account_number, ''), '^\s+|\s+$', '', 'g'), '.0', '') AS a
  FROM crm_customers
), keys AS (
  SELECT a AS k FROM c WHERE a <> ''
), full_keys AS (
  SELECT CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END AS k FROM c WHERE regexp_full_match(a, '[0-9]+')
), bare_keys AS (
  SELECT ltrim(a, '0') AS k FROM c WHERE a LIKE '0%'
), un AS (
  SELECT *, CASE WHEN regexp_full_match(a, '[0-9]+') THEN CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END END AS f
  FROM p
  WHERE a = '' OR (a NOT IN (FROM keys) AND ltrim(a, '0') NOT IN (FROM bare_keys)
    AND NOT (regexp_full_match(a, '[0-9]+') AND CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END IN (FROM full_keys)))
), cf AS (
  SELECT *, CASE WHEN regexp_full_match(a, '[0-9]+') THEN CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END END AS f FROM c
), near AS (
  SELECT u.f, k.f AS g FROM (SELECT DISTINCT f FROM un) u, (SELECT DISTINCT f FROM cf) k WHERE damerau_levenshtein(u.f, k.f) = 1
), found AS (
  SELECT device_serial, customer_id, 'email' AS evidence FROM un JOIN cf ON un.email = cf.email AND un.email <> ''
  UNION SELECT device_serial, customer_id, 'account' FROM un JOIN near ON un.f = near.f JOIN cf ON cf.f = near.g
)
SELECT device_serial, customer_id, CASE WHEN count(*) = 2 THEN 'both' ELSE min(evidence) END AS evidence,
       count(*) OVER (PARTITION BY device_serial) AS proposals
FROM found GROUP BY device_serial, customer_id
