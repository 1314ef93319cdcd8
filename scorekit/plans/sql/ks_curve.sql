-- Ascending class CDFs per score with gap, population share, scaled score and best cut.
WITH cur AS (
  SELECT app_id, model_name, score, weight, run_date
  FROM (SELECT *, row_number() OVER (PARTITION BY app_id, model_name ORDER BY scored_at DESC) AS rn
        FROM score_runs) t
  WHERE rn = 1 AND score IS NOT NULL
), lab AS (
  SELECT DISTINCT app_id, label AS y FROM applications WHERE label IS NOT NULL
), scored AS (
  SELECT cur.*, lab.y FROM cur JOIN lab USING (app_id)
), cnt AS (
  SELECT model_name, score, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN y = 1 THEN 0 ELSE 1 END)::DOUBLE AS neg, count(*)::DOUBLE AS n
  FROM scored GROUP BY model_name, score
), curve AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, sum(n) OVER w AS cum_n,
         sum(pos) OVER (PARTITION BY model_name) AS tot_p, sum(neg) OVER (PARTITION BY model_name) AS tot_q,
         sum(n) OVER (PARTITION BY model_name) AS tot_t
  FROM cnt WINDOW w AS (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c2 AS (
  SELECT *, tot_p - cum_pos + pos AS pos_ge, tot_q - cum_neg + neg AS neg_ge, tot_t - cum_n + n AS n_ge FROM curve
), k AS (
  SELECT model_name, score, cum_pos / tot_p AS cdf_bad, cum_neg / tot_q AS cdf_good,
         cum_pos / tot_p - cum_neg / tot_q AS gap, cum_n / tot_t AS pop_share
  FROM c2 WHERE tot_p > 0 AND tot_q > 0
), s AS (
  SELECT model_name, min(score) AS lo, max(score) AS hi
  FROM k GROUP BY model_name
), best AS (
  SELECT model_name, score AS best_score FROM (
    SELECT model_name, score, row_number() OVER (PARTITION BY model_name ORDER BY abs(gap) DESC, score ASC) AS rn FROM k) t
  WHERE rn = 1
)
SELECT k.model_name, k.score, cdf_bad, cdf_good, gap, pop_share,
       CASE WHEN hi = lo THEN NULL ELSE (k.score - lo) / (hi - lo) END AS scaled,
       k.score = best.best_score AS best
FROM k JOIN s USING (model_name) JOIN best USING (model_name)
