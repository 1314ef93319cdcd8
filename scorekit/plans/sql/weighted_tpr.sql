-- Weighted TPR at the ROC points nearest FPR 0.001, 0.005 and 0.01 per model.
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
), roc AS (
  SELECT model_name, score AS t, neg_ge / tot_q AS fpr, pos_ge / tot_p AS tpr FROM c2 WHERE tot_p > 0 AND tot_q > 0
), pick AS (
  SELECT model_name,
    (SELECT tpr FROM roc r2 WHERE r2.model_name = m.model_name ORDER BY abs(fpr - 0.001), t DESC LIMIT 1) AS tpr_001,
    (SELECT tpr FROM roc r2 WHERE r2.model_name = m.model_name ORDER BY abs(fpr - 0.005), t DESC LIMIT 1) AS tpr_005,
    (SELECT tpr FROM roc r2 WHERE r2.model_name = m.model_name ORDER BY abs(fpr - 0.01), t DESC LIMIT 1) AS tpr_01
  FROM (SELECT DISTINCT model_name FROM c2) m
)
SELECT model_name, tpr_001, tpr_005, tpr_01, 0.4 * tpr_001 + 0.3 * tpr_005 + 0.3 * tpr_01 AS value FROM pick
