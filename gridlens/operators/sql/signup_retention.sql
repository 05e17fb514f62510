-- Share of each partner's sign-ups still enrolled after every 30-day period, counting those that have reached it.
WITH t AS (
  SELECT DISTINCT * REPLACE (
    replace(device_serial, '_', '-') AS device_serial,
    regexp_replace(enrollment_date, '^\s+|\s+$', '', 'g') AS enrollment_date,
    lower(regexp_replace(enrollment_status, '^\s+|\s+$', '', 'g')) AS enrollment_status,
    regexp_replace(coalesce(utility_account_id, ''), '\.0$', '') AS utility_account_id)
  FROM portal_signups
), parsed AS (
  SELECT *, regexp_replace(opt_out_date, '^\s+|\s+$', '', 'g') AS o,
         CAST(CASE WHEN regexp_full_match(enrollment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(enrollment_date, '%Y-%m-%d')
                   WHEN regexp_full_match(enrollment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(enrollment_date, '%m/%d/%Y') END AS DATE) AS signed
  FROM t
), clean AS (
  SELECT DISTINCT device_serial, partner_name, customer_email, utility_account_id, utility_zone, iso_market, thermostat_model, signed, opt_out_date,
         CASE WHEN o <> '' THEN 'opted_out' WHEN enrollment_status = 'enrolled' THEN 'active'
              WHEN enrollment_status IN ('pending', 'suspended') THEN 'inactive' ELSE enrollment_status END AS status,
         CASE WHEN lower(trim(signup_incentive_paid)) IN ('true', '1', 'yes') THEN true
              WHEN lower(trim(signup_incentive_paid)) IN ('false', '0', 'no') THEN false END AS paid, annual_incentive_paid,
         CAST(CASE WHEN regexp_full_match(o, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o, '%Y-%m-%d')
                   WHEN regexp_full_match(o, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(o, '%m/%d/%Y') END AS DATE) AS out_on
  FROM parsed
), stays AS (
  SELECT partner_name, coalesce(out_on BETWEEN signed AND as_of, false) AS gone,
         CAST((CASE WHEN gone THEN out_on ELSE as_of END - signed) // 30 AS INTEGER) AS last
  FROM clean, (SELECT max(signed) AS as_of FROM clean)
  WHERE signed IS NOT NULL AND NOT (out_on IS NULL AND coalesce(status = 'opted_out', false))
), periods AS (
  SELECT partner_name, CAST(unnest(range(0, max(last) + 1)) AS INTEGER) AS period FROM stays GROUP BY partner_name
), counted AS (
  SELECT p.partner_name, p.period, count(*) AS at_risk, count(*) FILTER (WHERE s.gone AND s.last = p.period) AS opted_out
  FROM periods p JOIN stays s ON s.partner_name = p.partner_name AND s.last >= p.period GROUP BY ALL
)
SELECT *, product(1 - opted_out / at_risk) OVER (PARTITION BY partner_name ORDER BY period) AS retained_share FROM counted
