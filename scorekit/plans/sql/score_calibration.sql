-- Scores and observed default rate per model, month and band of width 0.1.
WITH cur AS (
  SELECT app_id, model_name, score, run_date // 100 AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC, score DESC NULLS LAST, run_date DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score >= 0 AND score <= 1
), b AS (
  SELECT i AS band, CAST((i - 1) / 10.0 AS DOUBLE) AS lower, CAST(i / 10.0 AS DOUBLE) AS upper FROM range(1, 11) t(i)
), s AS (
  SELECT cur.*, band, label FROM cur JOIN b ON score >= lower AND (score < upper OR band = 10)
  LEFT JOIN (SELECT DISTINCT app_id, label FROM applications) a USING (app_id)
), g AS (
  SELECT model_name, month, band, count(*) AS n, count(label) AS labelled, avg(score) FILTER (label IS NOT NULL) AS mean_score,
         avg((label = 1)::INTEGER) AS bad_rate
  FROM s GROUP BY model_name, month, band
), months AS (SELECT model_name, month, count(*) AS total FROM s GROUP BY model_name, month)
SELECT months.model_name, months.month::INTEGER AS month, b.band::INTEGER AS band, lower, upper, coalesce(n, 0)::BIGINT AS n,
       coalesce(n, 0)::DOUBLE / total AS share, coalesce(labelled, 0)::BIGINT AS labelled, mean_score, bad_rate
FROM months CROSS JOIN b LEFT JOIN g ON g.model_name = months.model_name AND g.month = months.month AND g.band = b.band
