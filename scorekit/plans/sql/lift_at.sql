-- Lift of the top 10% per model, all rows tied with the k-th highest score included.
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
), cut AS (
  SELECT model_name, max(n) AS n, max(bads_all) AS bads_all,
         max(CASE WHEN pos = CAST(floor(0.1 * n) AS BIGINT) THEN score END) AS cut
  FROM r GROUP BY model_name
)
SELECT c.model_name,
       CAST(CASE WHEN cut IS NULL THEN 0 ELSE (SELECT count(*) FROM scored s WHERE s.model_name = c.model_name AND s.score >= c.cut) END AS BIGINT) AS rows,
       CAST(CASE WHEN cut IS NULL THEN 0 ELSE (SELECT sum(y) FROM scored s WHERE s.model_name = c.model_name AND s.score >= c.cut) END AS BIGINT) AS bads,
       CASE WHEN cut IS NULL OR bads_all = 0 THEN NULL ELSE
         ((SELECT sum(y) FROM scored s WHERE s.model_name = c.model_name AND s.score >= c.cut)::DOUBLE /
          (SELECT count(*) FROM scored s WHERE s.model_name = c.model_name AND s.score >= c.cut)) / (bads_all::DOUBLE / n) END AS lift
FROM cut c
