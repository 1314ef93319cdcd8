-- count, mean, sample std, min, quartiles and max per numeric feature and period side.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), t AS (SELECT *, CASE WHEN apply_date < 20210101 THEN 'train' ELSE 'test' END AS side FROM apps), long_rows AS (
  SELECT side, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, 'duration' AS feature, CAST(duration AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM t
)
SELECT feature, side, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std,
       quantile_cont(value, 0.0) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, quantile_cont(value, 1.0) AS max
FROM long_rows WHERE value IS NOT NULL AND isfinite(value) GROUP BY feature, side
