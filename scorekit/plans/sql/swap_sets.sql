-- Applications that only one of two models declines, each declining its riskiest tenth of those both scored.
WITH cur AS (
  SELECT app_id, model_name, score
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn
        FROM score_runs WHERE model_name IN ('bureau_v4', 'gbt_v7', 'lr_v3', 'nn_v1', 'rf_v2')) t
  WHERE rn = 1
), ok AS (
  SELECT cur.*, y, lost
  FROM cur JOIN (SELECT DISTINCT app_id, label AS y, amount * CASE WHEN isfinite(loss_rate) THEN loss_rate ELSE 0 END AS lost
                 FROM applications WHERE label IN (0, 1)) a USING (app_id)
  WHERE isfinite(score) OR isinf(score)
), both_scored AS (
  SELECT o.model_name AS old_model, w.model_name AS new_model, o.y, o.lost, o.score AS old_score, w.score AS new_score,
         count(*) OVER p AS n, row_number() OVER (PARTITION BY o.model_name, w.model_name ORDER BY o.score DESC) AS old_at,
         row_number() OVER (PARTITION BY o.model_name, w.model_name ORDER BY w.score DESC) AS new_at
  FROM ok o JOIN ok w ON o.app_id = w.app_id AND o.model_name <> w.model_name
  WINDOW p AS (PARTITION BY o.model_name, w.model_name)
), cuts AS (
  SELECT old_model, new_model, max(CASE WHEN old_at = n // 10 THEN old_score END) AS old_cut, max(CASE WHEN new_at = n // 10 THEN new_score END) AS new_cut
  FROM both_scored GROUP BY old_model, new_model
), d AS (
  SELECT b.*, coalesce(old_score >= old_cut, false) AS by_old, coalesce(new_score >= new_cut, false) AS by_new
  FROM both_scored b JOIN cuts USING (old_model, new_model)
), g AS (
  SELECT old_model, new_model, count(*) AS n,
         count(*) FILTER (by_new AND NOT by_old) AS nd, sum(y) FILTER (by_new AND NOT by_old) AS db, sum(lost) FILTER (by_new AND NOT by_old) AS dl,
         count(*) FILTER (by_old AND NOT by_new) AS na, sum(y) FILTER (by_old AND NOT by_new) AS ab, sum(lost) FILTER (by_old AND NOT by_new) AS al
  FROM d GROUP BY old_model, new_model
), m AS (SELECT unnest(['bureau_v4', 'gbt_v7', 'lr_v3', 'nn_v1', 'rf_v2']) AS model_name)
SELECT o.model_name AS old_model, w.model_name AS new_model, coalesce(n, 0)::BIGINT AS n,
       coalesce(nd, 0)::BIGINT AS newly_declined, coalesce(db, 0)::BIGINT AS declined_bads, coalesce(dl, 0)::DOUBLE AS declined_loss,
       coalesce(na, 0)::BIGINT AS newly_accepted, coalesce(ab, 0)::BIGINT AS accepted_bads, coalesce(al, 0)::DOUBLE AS accepted_loss
FROM m o JOIN m w ON o.model_name <> w.model_name LEFT JOIN g ON g.old_model = o.model_name AND g.new_model = w.model_name
