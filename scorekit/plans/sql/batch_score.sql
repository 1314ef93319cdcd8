-- Scorecard score per application: sigmoid(-1.5 - sum of WoE), null WoE as 0.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), lab AS (SELECT * FROM apps WHERE label IS NOT NULL), fit_long AS (
  SELECT app_id, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM lab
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
), long_rows AS (
  SELECT app_id, label, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, label, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, label, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM lab
  UNION ALL SELECT app_id, label, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM lab
), binned AS (
  SELECT l.*, CAST(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) THEN -2 WHEN value = -1 THEN -1
         ELSE 1 + (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.cut < l.value) END AS INTEGER) AS bin
  FROM long_rows l
), wt AS (
  SELECT feature, bin, count(*) AS n, sum(CASE WHEN label <> 0 THEN 1 ELSE 0 END) AS bad FROM binned GROUP BY feature, bin
), wt2 AS (
  SELECT *, n - bad AS good,
         greatest(sum(n - bad) OVER (PARTITION BY feature), 0.5) AS GG,
         greatest(sum(bad) OVER (PARTITION BY feature), 0.5) AS BB,
         sum(n) OVER (PARTITION BY feature) AS NN
  FROM wt
), woe_tab AS (
  SELECT feature, bin, CAST(n AS BIGINT) AS n, CAST(bad AS BIGINT) AS bad, CAST(good AS BIGINT) AS good,
         bad::DOUBLE / n AS bad_rate, n::DOUBLE / NN AS share,
         ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG) AS woe,
         (good / GG - bad / BB) * (ln(CASE WHEN good = 0 THEN 0.5 ELSE good END / CASE WHEN bad = 0 THEN 0.5 ELSE bad END) + ln(BB / GG)) AS iv_part
  FROM wt2
),
all_long AS (
  SELECT app_id, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM apps
  UNION ALL SELECT app_id, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM apps
), all_binned AS (
  SELECT l.*, CAST(CASE WHEN value IS NULL OR (NOT isfinite(value) AND NOT isinf(value)) THEN -2 WHEN value = -1 THEN -1
         ELSE 1 + (SELECT count(*) FROM cuts c WHERE c.feature = l.feature AND c.cut < l.value) END AS INTEGER) AS bin
  FROM all_long l
), tr AS (
  SELECT b.app_id, b.feature, t.woe FROM all_binned b LEFT JOIN woe_tab t ON t.feature = b.feature AND t.bin = b.bin
)
SELECT app_id, 1 / (1 + exp(-(-1.5 - sum(coalesce(woe, 0))))) AS score FROM tr GROUP BY app_id
