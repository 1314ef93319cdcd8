-- Accuracy and error per model when score > 0.5 predicts bad.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
)
SELECT model_name, avg(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN (score > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS error
FROM scored GROUP BY model_name
