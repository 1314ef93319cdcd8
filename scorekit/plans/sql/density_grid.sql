-- Gaussian kernel density of amount and risk_score per label class on a 200-point grid.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT * FROM apps WHERE label IS NOT NULL), long_rows AS (
  SELECT label, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM lab
  UNION ALL SELECT label, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM lab
), vals AS (SELECT * FROM long_rows WHERE value IS NOT NULL AND isfinite(value) AND value <> -1),
span AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM vals GROUP BY feature),
cls AS (
  SELECT feature, label, count(*) AS n, stddev_samp(value) AS s FROM vals GROUP BY feature, label HAVING count(*) >= 2
), st AS (
  SELECT c.*, s.lo, (s.hi - s.lo) / 199 AS step, c.s * pow(c.n::DOUBLE, -0.2) AS h FROM cls c JOIN span s USING (feature)
), grid AS (
  SELECT feature, label, n, h, unnest(range(0, 200)) AS grid_index, lo, step FROM st
), g2 AS (SELECT *, lo + grid_index * step AS x FROM grid),
k AS (
  SELECT g.feature, g.label, g.grid_index, sum(exp(-pow(g.x - v.value, 2) / (2 * g.h * g.h))) AS k
  FROM g2 g JOIN vals v ON v.feature = g.feature AND v.label = g.label WHERE g.h > 0
  GROUP BY ALL
)
SELECT g.feature, CAST(g.label AS INTEGER) AS label, CAST(g.grid_index AS INTEGER) AS grid_index, g.x,
       CASE WHEN g.h > 0 THEN coalesce(k.k, 0) / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g2 g LEFT JOIN k USING (feature, label, grid_index)
