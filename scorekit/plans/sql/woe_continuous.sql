-- Income WoE buckets: missing, specials -1 and -999, quantile buckets for the rest.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT CAST(income AS DOUBLE) AS x, label AS y FROM apps WHERE label IS NOT NULL),
tagged AS (
  SELECT x, y, CASE WHEN x IS NULL OR (NOT isfinite(x) AND NOT isinf(x)) THEN 'missing' WHEN x = -1 THEN 'special:-1'
                    WHEN x = -999 THEN 'special:-999' END AS sp FROM lab
), reg AS (SELECT x FROM tagged WHERE sp IS NULL),
st AS (SELECT count(*) AS n, count(DISTINCT x) AS d FROM reg),
qk AS (SELECT n, CAST(floor(least(d / 16.0, 16)) + 1 AS BIGINT) AS q FROM st),
qs AS (SELECT n, i, (n - 1) * (i::DOUBLE / q) AS h FROM (SELECT n, q, unnest(range(0, q + 1)) AS i FROM qk) t),
ord AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS pos FROM reg),
edges AS (
  SELECT qs.i, CASE WHEN qs.h = floor(qs.h) THEN lo.x ELSE lo.x + (qs.h - floor(qs.h)) * (hi.x - lo.x) END AS e
  FROM qs JOIN ord lo ON lo.pos = floor(qs.h) JOIN ord hi ON hi.pos = least(floor(qs.h) + 1, qs.n - 1)
), buckets AS (
  SELECT CAST(a.i AS VARCHAR) AS bucket, a.e AS lower, b.e AS upper FROM edges a JOIN edges b ON b.i = a.i + 1
), assigned AS (
  SELECT coalesce(sp, (SELECT CAST(count(*) AS VARCHAR) FROM edges WHERE edges.e < tagged.x AND edges.i > 0)) AS bucket, y FROM tagged
), cnt AS (SELECT bucket, count(*) AS n, sum(y) AS bad FROM assigned GROUP BY bucket),
bounds AS (
  SELECT bucket, lower, upper FROM buckets
  UNION ALL SELECT 'special:-1', -1.0, -1.0 UNION ALL SELECT 'special:-999', -999.0, -999.0
  UNION ALL SELECT 'missing', NULL, NULL
), base AS (SELECT c.bucket, b.lower, b.upper, c.n, c.bad FROM cnt c LEFT JOIN bounds b USING (bucket)), t AS (SELECT *, n - bad AS good, greatest(sum(n - bad) OVER (), 0.5) AS GG, greatest(sum(bad) OVER (), 0.5) AS BB FROM base)
SELECT bucket, lower, upper, CAST(n AS BIGINT) AS n, CAST(bad AS BIGINT) AS bad,
  ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG) AS woe,
  (good / GG - bad / BB) * (ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG)) AS iv_part
FROM t
