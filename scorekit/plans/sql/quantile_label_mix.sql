-- Label class shares per rounded percentile rank of each numeric feature (null and NaN as -999).
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT * FROM apps WHERE label IS NOT NULL), long_rows AS (
  SELECT label, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'duration' AS feature, CAST(duration AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'periods' AS feature, CAST(periods AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'model_score_a' AS feature, CAST(model_score_a AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'model_score_b' AS feature, CAST(model_score_b AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'phone_used_time' AS feature, CAST(phone_used_time AS DOUBLE) AS value FROM lab
), v AS (SELECT feature, label, CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) THEN -999 ELSE value END AS value FROM long_rows),
r AS (SELECT feature, label, round_even(cume_dist() OVER (PARTITION BY feature ORDER BY value) * 100, 0) / 100 AS rank FROM v),
classes AS (SELECT DISTINCT label FROM v),
grid AS (SELECT DISTINCT r.feature, r.rank, c.label FROM r, classes c),
cnt AS (SELECT feature, rank, label, count(*) AS c FROM r GROUP BY ALL),
full_grid AS (
  SELECT g.feature, g.rank, g.label, greatest(coalesce(cnt.c, 0), 1) AS n
  FROM grid g LEFT JOIN cnt USING (feature, rank, label)
)
SELECT feature, rank, CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n,
       n::DOUBLE / sum(n) OVER (PARTITION BY feature, rank) AS share
FROM full_grid
