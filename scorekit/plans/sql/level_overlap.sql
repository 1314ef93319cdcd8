-- Distinct and shared levels and rows in shared levels between train and test, per text feature.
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
  UNION ALL SELECT is_base, 'employer' AS feature, CAST(employer AS VARCHAR) AS level FROM t
), c AS (
  SELECT feature, level, count(*) FILTER (WHERE is_base) AS a, count(*) FILTER (WHERE NOT is_base) AS b
  FROM long_rows GROUP BY feature, level
), f AS (
  SELECT feature, count(*) FILTER (WHERE a > 0) AS tl, count(*) FILTER (WHERE b > 0) AS sl,
         count(*) FILTER (WHERE a > 0 AND b > 0) AS sh,
         coalesce(sum(a) FILTER (WHERE a > 0 AND b > 0), 0) AS trs, coalesce(sum(b) FILTER (WHERE a > 0 AND b > 0), 0) AS tes,
         sum(a) AS ra, sum(b) AS rb
  FROM c GROUP BY feature
)
SELECT feature, CAST(tl AS BIGINT) AS train_levels, CAST(sl AS BIGINT) AS test_levels, CAST(sh AS BIGINT) AS shared_levels,
       CAST(trs AS BIGINT) AS train_rows_shared, CAST(tes AS BIGINT) AS test_rows_shared,
       CASE WHEN tl > 0 THEN sh::DOUBLE / tl END AS level_share_train, CASE WHEN sl > 0 THEN sh::DOUBLE / sl END AS level_share_test,
       CASE WHEN ra > 0 THEN trs::DOUBLE / ra END AS row_share_train, CASE WHEN rb > 0 THEN tes::DOUBLE / rb END AS row_share_test
FROM f
