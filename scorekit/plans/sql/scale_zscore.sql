-- risk_score standardised with the train mean and population std (+1e-4); -1 and null unchanged.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), st AS (
  SELECT avg(risk_score) AS mu, stddev_pop(risk_score) AS sd FROM apps
  WHERE apply_date < 20210101 AND risk_score IS NOT NULL AND (isfinite(risk_score) OR isinf(risk_score)) AND risk_score <> -1
)
SELECT app_id, CASE WHEN risk_score IS NULL OR risk_score = -1 THEN risk_score
                    ELSE (risk_score - st.mu) / (st.sd + 0.0001) END AS z
FROM apps, st
