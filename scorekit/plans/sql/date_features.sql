-- Calendar days from apply_date to first_pay_date and the yyyymm month of apply_date.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), d AS (
  SELECT app_id, apply_date,
         CASE WHEN apply_date BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(apply_date AS VARCHAR), '%Y%m%d') AS DATE) END AS a,
         CASE WHEN first_pay_date BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST(first_pay_date AS VARCHAR), '%Y%m%d') AS DATE) END AS p
  FROM apps
)
SELECT app_id, CAST(p - a AS INTEGER) AS days_to_first_pay, CASE WHEN a IS NOT NULL THEN CAST(apply_date // 100 AS INTEGER) END AS apply_month
FROM d
