-- Lift at 1%..20% of the highest scores per model, ties at each cut included.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), r AS (
  SELECT model_name, score, y, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS pos,
         count(*) OVER (PARTITION BY model_name) AS n, sum(y) OVER (PARTITION BY model_name) AS bads_all
  FROM scored
), pcts AS (SELECT range AS pct FROM range(1, 21)),
tot AS (SELECT model_name, max(n) AS n, max(bads_all) AS bads_all FROM r GROUP BY model_name),
cuts AS (
  SELECT t.model_name, p.pct, t.n, t.bads_all, CAST(floor((p.pct / 100.0) * t.n) AS BIGINT) AS k,
         (SELECT score FROM r WHERE r.model_name = t.model_name AND r.pos = CAST(floor((p.pct / 100.0) * t.n) AS BIGINT)) AS cut
  FROM tot t, pcts p
), sel AS (
  SELECT c.model_name, c.pct, c.k, c.n, c.bads_all,
         count(s.score) AS rows, coalesce(sum(s.y), 0) AS bads
  FROM cuts c LEFT JOIN scored s ON s.model_name = c.model_name AND c.cut IS NOT NULL AND s.score >= c.cut
  GROUP BY c.model_name, c.pct, c.k, c.n, c.bads_all
)
SELECT model_name, CAST(pct AS INTEGER) AS pct, CAST(rows AS BIGINT) AS rows, CAST(bads AS BIGINT) AS bads,
       CASE WHEN k = 0 OR bads_all = 0 THEN NULL ELSE (bads::DOUBLE / rows) / (bads_all::DOUBLE / n) END AS lift
FROM sel
