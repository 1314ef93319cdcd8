-- Log loss, squared error, lift at 3.2%, AUC and KS of every feasible candidate blend of the five models.
WITH cur AS (
  SELECT app_id, model_name, score
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL),
scored AS (SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)),
piv AS (SELECT app_id, y, max(score) FILTER (WHERE model_name = 'bureau_v4') AS s1, max(score) FILTER (WHERE model_name = 'gbt_v7') AS s2, max(score) FILTER (WHERE model_name = 'lr_v3') AS s3, max(score) FILTER (WHERE model_name = 'nn_v1') AS s4, max(score) FILTER (WHERE model_name = 'rf_v2') AS s5, count(*) AS m FROM scored GROUP BY app_id, y),
full_rows AS (SELECT * FROM piv WHERE s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL AND s5 IS NOT NULL),
cand AS (
  SELECT cand_id, weights,
         coalesce(len(weights) = 5 AND len(list_filter(weights, lambda x: x IS NOT NULL)) = 5
                  AND list_min(weights) >= 0.05 AND list_max(weights) <= 0.33, false) AS feasible
  FROM blend_weights
), ex AS (
  SELECT c.cand_id, p.y, c.weights[1] * p.s1 + c.weights[2] * p.s2 + c.weights[3] * p.s3 + c.weights[4] * p.s4 + c.weights[5] * p.s5 AS b FROM full_rows p, cand c WHERE c.feasible
), loss AS (
  SELECT cand_id, avg(-(y * ln(least(greatest(b, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(b, 1e-15), 1 - 1e-15)))) AS log_loss,
         avg(pow(b - y, 2)) AS mse
  FROM ex GROUP BY cand_id
), cnt AS (
  SELECT cand_id, b, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg,
         count(*)::DOUBLE AS n
  FROM ex GROUP BY cand_id, b
), curve AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(n) OVER w AS cum_n,
         sum(pos) OVER (PARTITION BY cand_id) AS tp, sum(neg) OVER (PARTITION BY cand_id) AS tq, sum(n) OVER (PARTITION BY cand_id) AS tn
  FROM cnt WINDOW w AS (PARTITION BY cand_id ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c2 AS (SELECT *, tp - cum_pos + pos AS pos_ge, tq - cum_neg + neg AS neg_ge, tn - cum_n + n AS n_ge FROM curve),
rk AS (
  SELECT cand_id,
         CASE WHEN max(tp) > 0 AND max(tq) > 0 THEN sum(pos * (cum_neg - neg + 0.5 * neg)) / (max(tp) * max(tq)) END AS auc,
         CASE WHEN max(tp) > 0 AND max(tq) > 0 THEN greatest(max(pos_ge / tp - neg_ge / tq), 0.0) END AS ks,
         max(tn) AS tn, max(tp) AS tp,
         CAST(floor(0.032 * max(tn)) AS BIGINT) AS k
  FROM c2 GROUP BY cand_id
), lift AS (
  SELECT c2.cand_id, CASE WHEN rk.k > 0 AND rk.tp > 0 THEN (c2.pos_ge / c2.n_ge) / (rk.tp / rk.tn) END AS lift
  FROM c2 JOIN rk USING (cand_id) WHERE c2.n_ge >= rk.k AND c2.n_ge - c2.n < rk.k
)
SELECT c.cand_id, c.feasible, loss.log_loss, loss.mse, lift.lift, rk.auc, rk.ks
FROM cand c LEFT JOIN loss USING (cand_id) LEFT JOIN rk USING (cand_id) LEFT JOIN lift USING (cand_id)
