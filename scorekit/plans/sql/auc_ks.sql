-- ROC AUC (ties half) and one-sided KS per model from per-score class counts.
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
  SELECT model_name, score, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg, count(*)::DOUBLE AS n
  FROM scored GROUP BY model_name, score
), curve AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(n) OVER w AS cum_n,
         sum(pos) OVER (PARTITION BY model_name) AS tot_p, sum(neg) OVER (PARTITION BY model_name) AS tot_q,
         sum(n) OVER (PARTITION BY model_name) AS tot_t
  FROM cnt WINDOW w AS (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c2 AS (
  SELECT *, tot_p - cum_pos + pos AS pos_ge, tot_q - cum_neg + neg AS neg_ge, tot_t - cum_n + n AS n_ge FROM curve
)
SELECT model_name, CAST(max(tot_t) AS BIGINT) AS n, CAST(max(tot_p) AS BIGINT) AS bads,
       CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN sum(pos * (cum_neg - neg + 0.5 * neg)) / (max(tot_p) * max(tot_q)) END AS auc,
       CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN greatest(max(pos_ge / tot_p - neg_ge / tot_q), 0.0) END AS ks
FROM c2 GROUP BY model_name
