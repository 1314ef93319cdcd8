-- Gradient/Hessian sums and Newton step of the focal objective (gamma 2.5) per model.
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
  SELECT model_name, y, p, 1 - 2 * y AS s, y + (1 - 2 * y) * p AS u, p + y - 1 AS v
  FROM (SELECT model_name, y::DOUBLE AS y, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored) q
), gh AS (
  SELECT model_name,
    2.5 * v * pow(u, 2.5) * ln(1 - u + 1e-9) + s * pow(u, 3.5) AS g,
    p * (1 - p) * (2.5 * ((pow(u, 2.5) + 2.5 * s * v * pow(u, 1.5)) * ln(1 - u + 1e-9) - s * v * pow(u, 2.5) / (1 - u)) + 3.5 * pow(u, 2.5)) AS h
  FROM c
)
SELECT model_name, sum(g) AS sum_g, sum(h) AS sum_h, CASE WHEN sum(h) <> 0 THEN -sum(g) / sum(h) END AS newton
FROM gh GROUP BY model_name
