-- Bads among exactly the first floor(0.05 n) rows by score desc, app_id asc.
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
  SELECT model_name, y, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, app_id ASC) AS pos,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM scored
)
SELECT model_name, CAST(floor(0.05 * max(n)) AS BIGINT) AS k,
       CAST(sum(CASE WHEN pos <= floor(0.05 * n) AND y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bads
FROM r GROUP BY model_name
