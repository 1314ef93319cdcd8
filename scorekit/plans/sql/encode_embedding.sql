-- The stored vector of each application's platform level.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT a.app_id, v.vec FROM apps a LEFT JOIN level_vectors v ON v.level = a.platform
