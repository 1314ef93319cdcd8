-- Coverage per numeric application feature and first-payment month.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), m AS (SELECT *, CAST(trunc(first_pay_date / 100) AS INTEGER) AS month FROM apps), long_rows AS (
  SELECT month, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'duration' AS feature, CAST(duration AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'periods' AS feature, CAST(periods AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'model_score_a' AS feature, CAST(model_score_a AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'model_score_b' AS feature, CAST(model_score_b AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM m
  UNION ALL SELECT month, 'phone_used_time' AS feature, CAST(phone_used_time AS DOUBLE) AS value FROM m
)
SELECT feature, month, CAST(count(*) AS BIGINT) AS n,
       1 - sum(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) OR value = -1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS coverage,
       1 - sum(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) OR value = -1 THEN 1 ELSE 0 END)::DOUBLE / count(*) < 0.2 AS low
FROM long_rows GROUP BY feature, month
