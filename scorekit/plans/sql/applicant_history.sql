-- Per application: its applicant's earlier applications, and their repayment news known before that day.
WITH a AS (
  SELECT DISTINCT app_id, applicant_id, amount, try_strptime(CAST(apply_date AS VARCHAR), '%Y%m%d')::DATE AS d
  FROM applications WHERE apply_date BETWEEN 10000101 AND 99991231
), valid AS (SELECT * FROM a WHERE d IS NOT NULL),
prior AS (
  SELECT n.app_id, count(*) AS apps, sum(o.amount) AS amount, min(n.d - o.d) AS days
  FROM valid n JOIN valid o ON o.applicant_id = n.applicant_id AND o.d < n.d GROUP BY n.app_id
), news AS (
  SELECT n.app_id, max(r.overdue_days) AS overdue,
         max(CASE WHEN lower(regexp_replace(r.status, '^\s+|\s+$', '', 'g')) = 'written_off' THEN 1 ELSE 0 END) AS wo
  FROM valid n JOIN valid o ON o.applicant_id = n.applicant_id AND o.d < n.d
  JOIN repayments r ON r.app_id = o.app_id AND r.updated_at < CAST(n.d AS TIMESTAMP) GROUP BY n.app_id
)
SELECT v.app_id, CAST(coalesce(p.apps, 0) AS BIGINT) AS prior_apps, p.amount AS prior_amount,
       CAST(p.days AS INTEGER) AS days_since_prior, CAST(w.overdue AS INTEGER) AS prior_max_overdue,
       CAST(coalesce(w.wo, 0) AS INTEGER) AS prior_written_off
FROM valid v LEFT JOIN prior p USING (app_id) LEFT JOIN news w USING (app_id)
