-- Null marry filled with the train mode, null or NaN risk_score with the train mean (-1 kept).
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), tr AS (SELECT * FROM apps WHERE apply_date < 20210101),
mode AS (
  SELECT marry AS mode FROM (SELECT marry, count(*) AS c FROM tr WHERE marry IS NOT NULL GROUP BY marry)
  ORDER BY c DESC, marry LIMIT 1
), mean AS (SELECT avg(risk_score) AS mu FROM tr WHERE risk_score IS NOT NULL AND (isfinite(risk_score) OR isinf(risk_score)) AND risk_score <> -1)
SELECT app_id, CASE WHEN apply_date < 20210101 THEN 'train' ELSE 'test' END AS side,
       coalesce(marry, (SELECT mode FROM mode)) AS marry_filled,
       CASE WHEN risk_score IS NULL OR (NOT isfinite(risk_score) AND NOT isinf(risk_score)) THEN (SELECT mu FROM mean) ELSE risk_score END AS risk_score_filled
FROM apps
