-- Five folds balanced within each label class: rows dealt round-robin in keyed-draw order.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT app_id, CAST(label AS INTEGER) AS label, (CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(app_id AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) / 4294967296.0) AS u FROM apps WHERE label IS NOT NULL)
SELECT app_id, label, CAST((row_number() OVER (PARTITION BY label ORDER BY u, app_id) - 1) % 5 AS INTEGER) AS fold FROM lab
