-- Coverage per numeric application feature: 1 - share of null, NaN or sentinel -1 cells.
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
)
SELECT feature, CAST(count(*) AS BIGINT) AS n,
       1 - sum(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) OR value = -1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS coverage,
       1 - sum(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) OR value = -1 THEN 1 ELSE 0 END)::DOUBLE / count(*) < 0.2 AS low
FROM long_rows GROUP BY feature
