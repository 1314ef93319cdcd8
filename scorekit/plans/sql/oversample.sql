-- Labelled applications plus bads drawn with replacement until bads = round(0.2 * goods).
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT app_id, CAST(label AS INTEGER) AS label FROM apps WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 0) AS g, count(*) FILTER (WHERE label = 1) AS b FROM lab),
t AS (SELECT g, b, CAST(round_even(0.2 * g, 0) AS BIGINT) AS tt FROM c),
bads AS (SELECT app_id, row_number() OVER (ORDER BY app_id) - 1 AS pos FROM lab WHERE label = 1),
draws AS (SELECT r.d AS id FROM t, range(0, greatest(t.tt - t.b, 0)) r(d) WHERE t.b > 0),
extra AS (SELECT bads.app_id, 1 AS label FROM draws, t, bads WHERE bads.pos = CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(draws.id AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) % t.b)
SELECT app_id, label FROM lab
UNION ALL SELECT app_id, CAST(label AS INTEGER) AS label FROM extra
