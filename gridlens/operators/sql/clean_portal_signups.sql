-- The staged portal table: dates, status, serials, paid flag and accounts cleaned, exact repeats dropped.
WITH t AS (
  SELECT *,
         regexp_replace(enrollment_date, '^\s+|\s+$', '', 'g') AS d,
         lower(regexp_replace(enrollment_status, '^\s+|\s+$', '', 'g')) AS s,
         lower(regexp_replace(signup_incentive_paid, '^\s+|\s+$', '', 'g')) AS f,
         regexp_replace(coalesce(utility_account_id, ''), '\.0$', '') AS acct
  FROM portal_signups
)
SELECT DISTINCT
  replace(device_serial, '_', '-') AS device_serial,
  partner_name, customer_email,
  acct AS utility_account_id,
  utility_zone, iso_market, thermostat_model,
  CAST(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d')
            WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%m/%d/%Y') END AS DATE)
    AS enrollment_date,
  CASE WHEN opt_out_date IS NOT NULL AND regexp_replace(opt_out_date, '^\s+|\s+$', '', 'g') <> '' THEN 'opted_out'
       WHEN s = 'enrolled' THEN 'active'
       WHEN s IN ('pending', 'suspended') THEN 'inactive'
       ELSE s END AS enrollment_status,
  opt_out_date,
  CASE WHEN f IN ('true', '1', 'yes') THEN true WHEN f IN ('false', '0', 'no') THEN false END AS signup_incentive_paid,
  annual_incentive_paid,
  length(acct) < 10 AS missing_leading_zero_flag
FROM t
