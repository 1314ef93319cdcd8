-- Agreement of early overdue flags with the final default.
WITH t(target, installment_no, days) AS (
  VALUES ('FPD10', 1, 10), ('FPD30', 1, 30), ('FPD60', 1, 60), ('FPD90', 1, 90), ('SPD10', 2, 10), ('SPD30', 2, 30), ('TPD10', 3, 10), ('TPD30', 3, 30)
), f AS (
  SELECT target, app_id, max(coalesce(overdue_days > days, false)::INTEGER) AS flag
  FROM repayments JOIN t USING (installment_no) GROUP BY target, app_id
), every AS (
  SELECT * FROM f
  UNION ALL SELECT 'OVD', app_id, max(flag) FROM f WHERE target IN ('FPD30', 'SPD30', 'TPD30') GROUP BY app_id HAVING count(*) = 3
), j AS (SELECT * FROM every JOIN (SELECT DISTINCT app_id, label FROM applications WHERE label IN (0, 1)) a USING (app_id))
SELECT target, count(label)::BIGINT AS n, coalesce(sum(flag), 0)::BIGINT AS flagged, coalesce(sum(label), 0)::BIGINT AS bads,
       coalesce(sum(flag * label), 0)::BIGINT AS caught,
       CASE WHEN min(flag) < max(flag) AND min(label) < max(label) THEN corr(flag, label) END AS corr
FROM (SELECT target FROM t UNION ALL SELECT 'OVD') names LEFT JOIN j USING (target) GROUP BY target
