-- Mean and total focal loss with alpha 0.5 and gamma 0.5 per model.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), c AS (SELECT model_name, y, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored),
l AS (SELECT model_name, -(0.5 * pow(1 - p, 0.5) * y * ln(p) + 0.5 * pow(p, 0.5) * (1 - y) * ln(1 - p)) AS loss FROM c)
SELECT model_name, avg(loss) AS focal_mean, sum(loss) AS focal_sum FROM l GROUP BY model_name
