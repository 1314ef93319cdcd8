-- Per application: installments, worst overdue days, 30/60/90-day flags, their sum and write-off.
WITH a AS (
  SELECT app_id, count(DISTINCT installment_no) AS n, CAST(coalesce(max(overdue_days), 0) AS INTEGER) AS m,
         max(CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'written_off' THEN 1 ELSE 0 END) AS wo
  FROM repayments GROUP BY app_id
)
SELECT app_id, CAST(n AS BIGINT) AS n_installments, m AS max_overdue_days,
       CAST(m > 30 AS INTEGER) AS ovd_30, CAST(m > 60 AS INTEGER) AS ovd_60, CAST(m > 90 AS INTEGER) AS ovd_90,
       CAST((m > 30)::INT + (m > 60)::INT + (m > 90)::INT AS INTEGER) AS bad_sum, CAST(wo AS INTEGER) AS written_off
FROM a
