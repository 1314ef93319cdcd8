-- Null, NaN and infinite income filled with the median of the remaining income values.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), m AS (SELECT quantile_cont(income, 0.5) AS m FROM apps WHERE income IS NOT NULL AND isfinite(income))
SELECT app_id, CASE WHEN income IS NULL OR NOT isfinite(income) THEN m.m ELSE income END AS income_filled FROM apps, m
