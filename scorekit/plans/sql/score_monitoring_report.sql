-- Rows, bads, AUC and one-sided KS per model and run month.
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
  SELECT model_name, CAST(run_date // 100 AS INTEGER) AS month, score,
         sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg
  FROM scored GROUP BY 1, 2, 3
), c AS (
  SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
         sum(pos) OVER (PARTITION BY model_name, month) AS tot_p, sum(neg) OVER (PARTITION BY model_name, month) AS tot_q
  FROM cnt WINDOW w AS (PARTITION BY model_name, month ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, month, CAST(max(tot_p + tot_q) AS BIGINT) AS n, CAST(max(tot_p) AS BIGINT) AS bads,
  CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN sum(pos * (cn - neg + 0.5 * neg)) / (max(tot_p) * max(tot_q)) END AS auc,
  CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN greatest(max((tot_p - cp + pos) / tot_p - (tot_q - cn + neg) / tot_q), 0.0) END AS ks
FROM c GROUP BY model_name, month
