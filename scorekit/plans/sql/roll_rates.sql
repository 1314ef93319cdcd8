-- Transitions between delinquency buckets from each installment to the next of the same application.
WITH worst AS (SELECT app_id, installment_no, max(overdue_days) AS d FROM repayments GROUP BY app_id, installment_no),
b AS (SELECT app_id, installment_no, CASE WHEN coalesce(d, 0) <= 0 THEN 'current' WHEN coalesce(d, 0) <= 30 THEN '1-30' WHEN coalesce(d, 0) <= 60 THEN '31-60' WHEN coalesce(d, 0) <= 90 THEN '61-90' ELSE '90+' END AS bucket FROM worst),
pairs AS (
  SELECT a.bucket AS from_bucket, c.bucket AS to_bucket
  FROM b a JOIN b c ON c.app_id = a.app_id AND c.installment_no = a.installment_no + 1
), cnt AS (SELECT from_bucket, to_bucket, count(*) AS n FROM pairs GROUP BY ALL)
SELECT from_bucket, to_bucket, CAST(n AS BIGINT) AS n, n::DOUBLE / sum(n) OVER (PARTITION BY from_bucket) AS share FROM cnt
