-- PSI per categorical feature over the levels of either side (null a level), empty cells counting one row.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), t AS (SELECT *, apply_date < 20210101 AS is_base FROM apps), long_rows AS (
  SELECT is_base, 'product' AS feature, CAST(product AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'channel' AS feature, CAST(channel AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'sex' AS feature, CAST(sex AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'marry' AS feature, CAST(marry AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'house_type' AS feature, CAST(house_type AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'degree' AS feature, CAST(degree AS VARCHAR) AS level FROM t
  UNION ALL SELECT is_base, 'platform' AS feature, CAST(platform AS VARCHAR) AS level FROM t
), c AS (
  SELECT feature, level, greatest(count(*) FILTER (WHERE is_base), 1) AS a, greatest(count(*) FILTER (WHERE NOT is_base), 1) AS b
  FROM long_rows GROUP BY feature, level
), pq AS (SELECT feature, a::DOUBLE / sum(a) OVER (PARTITION BY feature) AS p, b::DOUBLE / sum(b) OVER (PARTITION BY feature) AS q FROM c)
SELECT feature, round_even(sum((p - q) * ln(p / q)) * 10000, 0) / 10000 AS psi FROM pq GROUP BY feature
