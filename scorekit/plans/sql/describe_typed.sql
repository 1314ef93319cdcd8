-- Non-null count, distinct count, most frequent value and its count per application text column.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), long_rows AS (
  SELECT 'product' AS feature, CAST(product AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'channel' AS feature, CAST(channel AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'sex' AS feature, CAST(sex AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'marry' AS feature, CAST(marry AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'house_type' AS feature, CAST(house_type AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'degree' AS feature, CAST(degree AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'platform' AS feature, CAST(platform AS VARCHAR) AS value FROM apps
  UNION ALL SELECT 'employer' AS feature, CAST(employer AS VARCHAR) AS value FROM apps
), feats AS (SELECT unnest(['product', 'channel', 'sex', 'marry', 'house_type', 'degree', 'platform', 'employer']) AS column_name),
c AS (SELECT feature AS column_name, value, count(*) AS c FROM long_rows WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value) AS rn FROM c),
per AS (
  SELECT column_name, sum(c) AS cnt, count(*) AS uniq, max(CASE WHEN rn = 1 THEN value END) AS top,
         max(CASE WHEN rn = 1 THEN c END) AS freq
  FROM r GROUP BY column_name
)
SELECT f.column_name, CAST(coalesce(cnt, 0) AS BIGINT) AS count, CAST(coalesce(uniq, 0) AS BIGINT) AS "unique",
       top, CAST(freq AS BIGINT) AS freq
FROM feats f LEFT JOIN per USING (column_name)
