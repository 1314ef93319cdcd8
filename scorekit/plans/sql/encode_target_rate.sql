-- Rank of each platform level's bad rate, ascending, ties by level with the null level last.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), r AS (SELECT platform, avg(label) AS rate FROM apps GROUP BY platform),
rk AS (SELECT platform, CAST(row_number() OVER (ORDER BY rate, platform NULLS LAST) AS INTEGER) AS tre FROM r WHERE rate IS NOT NULL)
SELECT a.app_id, rk.tre AS platform_tre FROM apps a LEFT JOIN rk ON rk.platform IS NOT DISTINCT FROM a.platform
