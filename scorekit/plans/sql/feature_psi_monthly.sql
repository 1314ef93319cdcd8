-- PSI per feature and month after the base year 2019, against 2019 applications; empty bins count one row.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), t AS (
  SELECT *, apply_date // 10000 = 2019 AS is_base, CASE WHEN apply_date // 10000 = 2019 THEN NULL ELSE CAST(apply_date // 100 AS INTEGER) END AS grp
  FROM apps WHERE apply_date // 10000 >= 2019
), long_rows AS (
  SELECT is_base, grp, 'amount' AS feature, CAST(amount AS DOUBLE) AS value FROM t
  UNION ALL SELECT is_base, grp, 'income' AS feature, CAST(income AS DOUBLE) AS value FROM t
  UNION ALL SELECT is_base, grp, 'risk_score' AS feature, CAST(risk_score AS DOUBLE) AS value FROM t
  UNION ALL SELECT is_base, grp, 'loan_amount_ratio' AS feature, CAST(loan_amount_ratio AS DOUBLE) AS value FROM t
  UNION ALL SELECT is_base, grp, 'phone_used_time' AS feature, CAST(phone_used_time AS DOUBLE) AS value FROM t
), rows_ AS (SELECT feature, is_base, grp, CASE WHEN (value IS NULL OR (NOT isfinite(value) AND NOT isinf(value))) THEN -999 ELSE value END AS value FROM long_rows),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM rows_ WHERE is_base GROUP BY feature
), e2 AS (
  SELECT feature, CASE WHEN len(e) > 2 THEN e[2:len(e) - 1] ELSE [] END AS inner_edges, greatest(len(e) - 1, 1) AS k FROM e
), binned AS (
  SELECT r.feature, r.is_base, r.grp, 1 + len(list_filter(e2.inner_edges, lambda x: x < r.value)) AS bin
  FROM rows_ r JOIN e2 USING (feature)
), groups AS (SELECT DISTINCT feature, grp FROM binned WHERE NOT is_base),
grid AS (SELECT g.feature, g.grp, unnest(range(1, e2.k + 1)) AS bin FROM groups g JOIN e2 USING (feature)),
bc AS (SELECT feature, bin, count(*) AS b FROM binned WHERE is_base GROUP BY ALL),
oc AS (SELECT feature, grp, bin, count(*) AS o FROM binned WHERE NOT is_base GROUP BY ALL),
cells AS (
  SELECT grid.feature, grid.grp, grid.bin, coalesce(bc.b, 0) AS b, coalesce(oc.o, 0) AS o
  FROM grid LEFT JOIN bc ON bc.feature = grid.feature AND bc.bin = grid.bin
  LEFT JOIN oc ON oc.feature = grid.feature AND oc.grp = grid.grp AND oc.bin = grid.bin
), sm AS (SELECT *, greatest(b, 1) AS bs, greatest(o, 1) AS os FROM cells),
pq AS (
  SELECT *, bs::DOUBLE / sum(bs) OVER (PARTITION BY feature, grp) AS p, os::DOUBLE / sum(os) OVER (PARTITION BY feature, grp) AS q FROM sm
), psi AS (
  SELECT feature, grp, CAST(sum(b) AS BIGINT) AS base_rows, CAST(sum(o) AS BIGINT) AS observed_rows,
         sum(CASE WHEN p > 0 AND q > 0 THEN (p - q) * ln(p / q) WHEN p > 0 OR q > 0 THEN 'inf'::DOUBLE ELSE 0 END) AS psi
  FROM pq GROUP BY feature, grp
)
SELECT feature, CAST(grp AS INTEGER) AS month, base_rows, observed_rows, psi FROM psi
