-- Code per platform level in order of first appearance (smallest app_id); null platform gets -1.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lv AS (SELECT platform, min(app_id) AS first FROM apps WHERE platform IS NOT NULL GROUP BY platform),
codes AS (SELECT platform, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS code FROM lv)
SELECT a.app_id, CAST(CASE WHEN a.platform IS NULL THEN -1 ELSE c.code END AS INTEGER) AS code
FROM apps a LEFT JOIN codes c ON c.platform = a.platform
