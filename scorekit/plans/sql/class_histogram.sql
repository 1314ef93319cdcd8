-- Ten-bin histogram of each numeric feature per label class on shared edges.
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
), vals AS (SELECT * FROM long_rows WHERE value IS NOT NULL AND isfinite(value)),
e AS (
  SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals GROUP BY feature
), e2 AS (SELECT feature, lo, (hi - lo) / 10 AS width FROM e),
b AS (
  SELECT v.feature, label, least(CAST(floor((v.value - e2.lo) / e2.width) AS INTEGER) + 1, 10) AS bin
  FROM vals v JOIN e2 USING (feature)
), cnt AS (SELECT feature, label, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (
  SELECT g.feature, label, e2.lo, e2.width, unnest(range(1, 11)) AS bin
  FROM (SELECT DISTINCT feature, label FROM vals) g JOIN e2 USING (feature)
)
SELECT g.feature, CAST(g.label AS INTEGER) AS label, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN cnt c ON c.feature = g.feature AND c.label = g.label AND c.bin = g.bin
