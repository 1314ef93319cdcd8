-- AUC, mean log loss and lift at 1/2/3% with the best of those lifts per model.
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
), auc AS (
  SELECT model_name, CASE WHEN max(tot_p) > 0 AND max(tot_q) > 0 THEN sum(pos * (cum_neg - neg + 0.5 * neg)) / (max(tot_p) * max(tot_q)) END AS auc
  FROM c2 GROUP BY model_name
), loss AS (
  SELECT model_name, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss
  FROM (SELECT model_name, y, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM scored) q GROUP BY model_name
), k AS (
  SELECT model_name, pct, CAST(floor((pct / 100.0) * tot_t) AS BIGINT) AS k, max(tot_t) OVER (PARTITION BY model_name) AS tot_t,
         max(tot_p) OVER (PARTITION BY model_name) AS tot_p
  FROM (SELECT DISTINCT model_name, tot_t, tot_p FROM c2) t, (SELECT unnest([1, 2, 3]) AS pct) p
), hit AS (
  SELECT k.model_name, k.pct,
         CASE WHEN k.k = 0 OR k.tot_p = 0 THEN NULL ELSE (c2.pos_ge / c2.n_ge) / (k.tot_p / k.tot_t) END AS lift
  FROM k LEFT JOIN c2 ON c2.model_name = k.model_name AND c2.n_ge >= k.k AND c2.n_ge - c2.n < k.k
)
SELECT a.model_name, a.auc, l.loss,
  max(CASE WHEN pct = 1 THEN lift END) AS lift_1, max(CASE WHEN pct = 2 THEN lift END) AS lift_2,
  max(CASE WHEN pct = 3 THEN lift END) AS lift_3, max(lift) AS best_lift
FROM auc a JOIN loss l USING (model_name) JOIN hit h USING (model_name)
GROUP BY a.model_name, a.auc, l.loss
