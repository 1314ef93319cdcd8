-- model_score_a scaled with the train minimum and maximum, unclipped.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), st AS (SELECT min(model_score_a) AS lo, max(model_score_a) AS hi FROM apps WHERE apply_date < 20210101)
SELECT app_id, CASE WHEN st.hi = st.lo THEN NULL ELSE (model_score_a - st.lo) / (st.hi - st.lo) END AS scaled
FROM apps, st
