-- count, distinct, mean, population std, min, quartiles and max per numeric application feature.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), long_rows AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'income' AS feature, CAST(income AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'duration' AS feature, CAST(duration AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'periods' AS feature, CAST(periods AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'model_score_a' AS feature, CAST(model_score_a AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'model_score_b' AS feature, CAST(model_score_b AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature, CAST(phone_used_time AS DOUBLE) AS value FROM apps
), vals AS (SELECT * FROM long_rows WHERE value IS NOT NULL AND isfinite(value)),
feats AS (SELECT unnest(['age', 'income', 'amount', 'duration', 'periods', 'risk_score', 'model_score_a', 'model_score_b', 'loan_amount_ratio', 'phone_used_time']) AS feature),
st AS (
  SELECT feature, count(*) AS cnt, count(DISTINCT value) AS uniq, avg(value) AS mean, stddev_pop(value) AS std,
         quantile_cont(value, 0.0) AS mn, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS med,
         quantile_cont(value, 0.75) AS q75, quantile_cont(value, 1.0) AS mx
  FROM vals GROUP BY feature
)
SELECT f.feature, CAST(coalesce(cnt, 0) AS BIGINT) AS count, CAST(coalesce(uniq, 0) AS BIGINT) AS "unique",
       mean, std, mn AS min, q25, med AS median, q75, mx AS max
FROM feats f LEFT JOIN st USING (feature)
