-- Size and bad rate per level of each text feature, rare train levels pooled as UNK.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), t AS (SELECT *, CASE WHEN apply_date < 20210101 THEN 1 ELSE 0 END AS is_train FROM apps), long_rows AS (
  SELECT is_train, label, 'product' AS feature, CAST(product AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'channel' AS feature, CAST(channel AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'sex' AS feature, CAST(sex AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'marry' AS feature, CAST(marry AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'house_type' AS feature, CAST(house_type AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'degree' AS feature, CAST(degree AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'platform' AS feature, CAST(platform AS VARCHAR) AS lvl FROM t
  UNION ALL SELECT is_train, label, 'employer' AS feature, CAST(employer AS VARCHAR) AS lvl FROM t
), l AS (SELECT feature, coalesce(lvl, '-1') AS level, is_train, label FROM long_rows),
tc AS (SELECT feature, level, sum(is_train) AS n_train FROM l GROUP BY ALL),
pool AS (SELECT feature, count(*) FILTER (WHERE n_train > 0) >= 50 AS pool FROM tc GROUP BY feature),
mapped AS (
  SELECT l.feature, CASE WHEN p.pool AND tc.n_train BETWEEN 1 AND 29 THEN 'UNK' ELSE l.level END AS level, l.label
  FROM l JOIN tc USING (feature, level) JOIN pool p USING (feature)
)
SELECT feature, level, CAST(count(*) AS BIGINT) AS n,
       round_even(sum(label)::DOUBLE / count(label) * 1000, 0) / 1000 AS rate
FROM mapped GROUP BY feature, level
