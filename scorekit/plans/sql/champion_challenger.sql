-- AUC, KS and weighted log loss of each model on the applications that all five scored, by comparing every bad with every good.
WITH cur AS (
  SELECT app_id, model_name, score, weight
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC, score DESC NULLS LAST, weight DESC) AS rn
        FROM score_runs WHERE model_name IN ('bureau_v4', 'gbt_v7', 'lr_v3', 'nn_v1', 'rf_v2')) t
  WHERE rn = 1
), ok AS (
  SELECT cur.*, a.label AS y, count(*) OVER (PARTITION BY app_id) AS models
  FROM cur JOIN (SELECT DISTINCT app_id, label FROM applications WHERE label IN (0, 1)) a USING (app_id)
  WHERE isfinite(score) OR isinf(score)
), s AS (SELECT * FROM ok WHERE models = 5),
base AS (
  SELECT model_name, count(*) AS n, sum(y) AS bads,
         avg(-weight * ln(CASE WHEN y = 1 THEN p ELSE 1 - p END)) AS loss
  FROM (SELECT *, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM s) t GROUP BY model_name
), pairs AS (
  SELECT b.model_name, avg(CASE WHEN b.score > g.score THEN 1.0::DOUBLE WHEN b.score = g.score THEN 0.5 ELSE 0 END) AS auc
  FROM s b JOIN s g ON b.model_name = g.model_name AND b.y = 1 AND g.y = 0 GROUP BY b.model_name
), gaps AS (
  SELECT t.model_name, t.score, avg(CASE WHEN s.y = 1 THEN (s.score >= t.score)::INTEGER END)
         - avg(CASE WHEN s.y = 0 THEN (s.score >= t.score)::INTEGER END) AS gap
  FROM (SELECT DISTINCT model_name, score FROM s) t JOIN s ON s.model_name = t.model_name GROUP BY t.model_name, t.score
), m AS (SELECT unnest(['bureau_v4', 'gbt_v7', 'lr_v3', 'nn_v1', 'rf_v2']) AS model_name)
SELECT m.model_name, coalesce(n, 0)::BIGINT AS n, coalesce(bads, 0)::BIGINT AS bads, auc,
       (SELECT greatest(max(gap), 0) FROM gaps WHERE gaps.model_name = m.model_name) AS ks, loss,
       CASE WHEN auc IS NOT NULL THEN row_number() OVER (ORDER BY auc DESC NULLS LAST, m.model_name) END::INTEGER AS rank
FROM m LEFT JOIN base ON base.model_name = m.model_name LEFT JOIN pairs ON pairs.model_name = m.model_name
