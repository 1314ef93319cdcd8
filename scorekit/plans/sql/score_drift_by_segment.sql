-- PSI of each production model's score per product and run month against the model's first run month.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), cur AS (
  SELECT app_id, model_name, score, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), r AS (
  SELECT c.model_name, coalesce(a.product, 'null') AS segment, CAST(trunc(c.run_date / 100) AS INTEGER) AS month,
         CAST(c.score AS DOUBLE) AS value
  FROM cur c JOIN apps a USING (app_id)
), b AS (SELECT model_name, min(month) AS base_month FROM r GROUP BY model_name),
rows_ AS (
  SELECT r.model_name || '|' || r.segment AS feature, r.month = b.base_month AS is_base, r.month AS grp, r.value
  FROM r JOIN b USING (model_name)
), e AS (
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
), observed AS (SELECT feature, grp, count(*) AS n FROM rows_ WHERE NOT is_base GROUP BY ALL)
SELECT split_part(feature, '|', 1) AS model_name, substr(feature, length(split_part(feature, '|', 1)) + 2) AS segment,
       CAST(grp AS INTEGER) AS month, coalesce(base_rows, 0) AS base_rows, n AS observed_rows, psi
FROM observed LEFT JOIN psi USING (feature, grp)
