-- Decile cut points per feature (at most 10 bins, 16+ distinct values per bin, sentinel -1 out).
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), fit_long AS (
  SELECT app_id, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM apps
), fit_vals AS (
  SELECT feature, value FROM fit_long
  WHERE value IS NOT NULL AND isfinite(value) AND value <> -1
), fit_st AS (
  SELECT feature, count(*) AS n, count(DISTINCT value) AS d FROM fit_vals GROUP BY feature
), fit_k AS (
  SELECT feature, n, CAST(CASE WHEN floor(least(d / 16.0, 10)) = 0 THEN d ELSE floor(least(d / 16.0, 10)) END AS BIGINT) AS k
  FROM fit_st
), fit_q AS (
  SELECT feature, n, i, (n - 1) * (i::DOUBLE / k) AS h FROM (SELECT feature, n, k, unnest(range(1, k)) AS i FROM fit_k) t
), fit_ord AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS pos FROM fit_vals
), fit_cut AS (
  SELECT q.feature, lo.value + (q.h - floor(q.h)) * (hi.value - lo.value) AS cut
  FROM fit_q q
  JOIN fit_ord lo ON lo.feature = q.feature AND lo.pos = floor(q.h)
  JOIN fit_ord hi ON hi.feature = q.feature AND hi.pos = least(floor(q.h) + 1, q.n - 1)
), cuts AS (
  SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY cut) AS INTEGER) AS cut_index, cut
  FROM (SELECT DISTINCT feature, cut FROM fit_cut) u
)
SELECT feature, cut_index, cut FROM cuts
