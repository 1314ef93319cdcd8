-- Cross-entropy with the bad class weighted by goods/bads, divided by the row count.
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
a AS (SELECT model_name, count(*)::DOUBLE AS n, sum(y)::DOUBLE AS bads,
             sum(-y * ln(p)) AS lp, sum(-(1 - y) * ln(1 - p)) AS ln_ FROM c GROUP BY model_name)
SELECT model_name, CASE WHEN bads > 0 THEN (n - bads) / bads END AS w,
       CASE WHEN bads > 0 THEN ((n - bads) / bads * lp + ln_) / n END AS loss
FROM a
