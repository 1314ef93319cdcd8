-- Applications from 2021-07-01 are test; earlier ones valid or train by a keyed draw on app_id.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT app_id, CASE WHEN apply_date >= 20210701 THEN 'test' WHEN (CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(app_id AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) / 4294967296.0) < 0.2 THEN 'valid' ELSE 'train' END AS side FROM apps
