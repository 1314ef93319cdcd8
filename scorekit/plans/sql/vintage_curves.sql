-- Cumulative 30+ days-past-due rate by application month and months on book.
WITH per_app AS (
  SELECT app_id, min(installment_no) FILTER (WHERE overdue_days > 30) AS first_bad, max(installment_no) AS last
  FROM repayments GROUP BY app_id
), apps AS (SELECT DISTINCT app_id, apply_date FROM applications),
v AS (SELECT p.*, CAST(trunc(a.apply_date / 100) AS INTEGER) AS vintage FROM per_app p JOIN apps a USING (app_id) WHERE p.last >= 1),
e AS (SELECT vintage, first_bad, unnest(range(1, last + 1)) AS mob FROM v)
SELECT vintage, CAST(mob AS INTEGER) AS mob, CAST(count(*) AS BIGINT) AS reached,
       CAST(count(*) FILTER (WHERE first_bad <= mob) AS BIGINT) AS bad,
       (count(*) FILTER (WHERE first_bad <= mob))::DOUBLE / count(*) AS rate
FROM e GROUP BY vintage, mob
