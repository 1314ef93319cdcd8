-- WoE and IV part per platform level.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), c AS (
  SELECT platform AS level, count(*) AS n, sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS bad FROM apps WHERE label IS NOT NULL GROUP BY platform
), t AS (SELECT *, n - bad AS good, greatest(sum(n - bad) OVER (), 0.5) AS GG, greatest(sum(bad) OVER (), 0.5) AS BB FROM c)
SELECT level, CAST(n AS BIGINT) AS n, CAST(bad AS BIGINT) AS bad,
  ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG) AS woe,
  (good / GG - bad / BB) * (ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG)) AS iv_part
FROM t
