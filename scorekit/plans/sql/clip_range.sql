-- Age limited to the closed range 18 to 75; null stays null.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT app_id, CAST(CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 18 WHEN age > 75 THEN 75 ELSE age END AS INTEGER) AS age_clipped
FROM apps
