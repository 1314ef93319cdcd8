-- Rows, bads, goods and default rate per de-duplicated score decile band per model.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), q AS (
  SELECT model_name, list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM scored GROUP BY model_name
), b AS (
  SELECT s.model_name, s.y,
         greatest(1, len(list_filter(q.e, lambda x: x < s.score))) AS band
  FROM scored s JOIN q USING (model_name)
), grid AS (
  SELECT model_name, e, generate_series AS band FROM q, generate_series(1, greatest(len(e) - 1, 1))
), cnt AS (SELECT model_name, band, count(*) AS n, sum(y) AS bad FROM b GROUP BY model_name, band)
SELECT g.model_name, CAST(g.band AS INTEGER) AS band, g.e[g.band] AS lower, g.e[least(g.band + 1, len(g.e))] AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(bad, 0) AS BIGINT) AS bad,
       CAST(coalesce(n, 0) - coalesce(bad, 0) AS BIGINT) AS good,
       CASE WHEN coalesce(n, 0) > 0 THEN bad::DOUBLE / n END AS default_rate
FROM grid g LEFT JOIN cnt c ON c.model_name = g.model_name AND c.band = g.band
