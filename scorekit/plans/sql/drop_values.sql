-- Applications whose sex is not an unusable value ('Unknown', '未知'); null sex kept.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT app_id, sex FROM apps WHERE sex IS NULL OR sex NOT IN ('Unknown', '未知')
