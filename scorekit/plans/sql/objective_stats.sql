-- Gradient/Hessian sums and Newton step of six booster objectives per model.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), c AS (
  SELECT model_name, y::DOUBLE AS y, p, ln(p / (1 - p)) AS f, ln(p / (1 - p)) - y AS d, 2 * y - 1 AS t
  FROM (SELECT model_name, y, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored) s
), g AS (
  SELECT model_name, 'squared_hinge' AS objective,
         CASE WHEN f * t < 1 THEN 2 * t * t * f - 2 * t ELSE 0 END AS g, CASE WHEN f * t < 1 THEN 2 * t * t ELSE 0 END AS h FROM c
  UNION ALL SELECT model_name, 'logistic', p - y, p * (1 - p) FROM c
  UNION ALL SELECT model_name, 'pseudo_huber', d / sqrt(1 + d * d), pow(1 + d * d, -1.5) FROM c
  UNION ALL SELECT model_name, 'fair', d / (abs(d) + 1), 1 / pow(abs(d) + 1, 2) FROM c
  UNION ALL SELECT model_name, 'log_cosh', tanh(d), 1 / pow(cosh(d), 2) FROM c
  UNION ALL SELECT model_name, 'scaled_sign', 200 * sign(d), 500.0 FROM c
)
SELECT model_name, objective, sum(g) AS sum_g, sum(h) AS sum_h,
       CASE WHEN sum(h) <> 0 THEN -sum(g) / sum(h) END AS newton
FROM g GROUP BY model_name, objective
