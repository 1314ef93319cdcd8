-- Weighted two-sided KS per model, bad meaning label > 0.5.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), cnt AS (
  SELECT model_name, score, sum(CASE WHEN y > 0.5 THEN weight ELSE 0 END) AS pos,
         sum(CASE WHEN y > 0.5 THEN 0 ELSE weight END) AS neg
  FROM scored GROUP BY model_name, score
), c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model_name) AS tot_p, sum(neg) OVER (PARTITION BY model_name) AS tot_q
  FROM cnt WINDOW w AS (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN max(abs(cp / tot_p - cn / tot_q)) END AS ks
FROM c GROUP BY model_name
