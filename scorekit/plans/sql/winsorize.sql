-- amount and loan_amount_ratio clipped to their 5th and 95th percentiles; null and NaN kept.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), long_rows AS (
  SELECT app_id, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM apps
), q AS (
  SELECT feature, quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi
  FROM long_rows WHERE value IS NOT NULL AND isfinite(value) GROUP BY feature
)
SELECT l.app_id, l.feature,
       CASE WHEN l.value IS NULL OR (NOT isfinite(l.value) AND NOT isinf(l.value)) THEN l.value WHEN q.lo IS NULL THEN l.value
            WHEN l.value < q.lo THEN q.lo WHEN l.value > q.hi THEN q.hi ELSE l.value END AS value
FROM long_rows l LEFT JOIN q USING (feature)
