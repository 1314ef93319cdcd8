-- income as ln(|income| + 1), the sentinel -1, null and NaN unchanged.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT app_id, CASE WHEN income IS NULL OR (NOT isfinite(income) AND NOT isinf(income)) OR income = -1 THEN income ELSE ln(abs(income) + 1) END AS income_log
FROM apps
