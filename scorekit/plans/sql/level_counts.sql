-- Application counts per housing level and label.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT house_type, label, CAST(count(*) AS BIGINT) AS n FROM apps GROUP BY house_type, label
