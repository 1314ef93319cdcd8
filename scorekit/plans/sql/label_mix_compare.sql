-- Label class shares per rounded percentile rank, ranks taken within each period side.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), t AS (SELECT *, CASE WHEN apply_date < 20210101 THEN 'train' ELSE 'test' END AS side FROM apps WHERE label IS NOT NULL),
long_rows AS (
  SELECT side, label, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, label, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM t
  UNION ALL SELECT side, label, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM t
), v AS (SELECT feature, side, label, CASE WHEN (value IS NULL OR (NOT isfinite(value) AND NOT isinf(value))) THEN -999 ELSE value END AS value FROM long_rows),
r AS (SELECT feature, side, label, round_even(cume_dist() OVER (PARTITION BY feature, side ORDER BY value) * 100, 0) / 100 AS rank FROM v),
classes AS (SELECT DISTINCT label FROM v),
grid AS (SELECT DISTINCT r.feature, r.side, r.rank, c.label FROM r, classes c),
cnt AS (SELECT feature, side, rank, label, count(*) AS c FROM r GROUP BY ALL),
full_grid AS (
  SELECT g.feature, g.side, g.rank, g.label, greatest(coalesce(cnt.c, 0), 1) AS n
  FROM grid g LEFT JOIN cnt USING (feature, side, rank, label)
)
SELECT feature, side, rank, CAST(label AS INTEGER) AS label, CAST(n AS BIGINT) AS n,
       n::DOUBLE / sum(n) OVER (PARTITION BY feature, side, rank) AS share
FROM full_grid
