-- Quartiles, 1.5 IQR whiskers and outlier count of amount and income per product.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), long_rows AS (
  SELECT product, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM apps
  UNION ALL SELECT product, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM apps
), vals AS (SELECT * FROM long_rows WHERE value IS NOT NULL AND isfinite(value)),
q AS (
  SELECT feature, product, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY feature, product
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.feature, f.product, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(v.value) FILTER (WHERE v.value >= f.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= f.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS BIGINT) AS n_outliers
FROM f JOIN vals v ON v.feature = f.feature AND v.product IS NOT DISTINCT FROM f.product
GROUP BY f.feature, f.product, f.n, f.q1, f.median, f.q3
