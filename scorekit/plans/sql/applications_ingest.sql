-- Distinct applications passing validation: a real yyyymmdd apply_date, positive amount and periods.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT app_id, applicant_id, apply_date, first_pay_date, product, channel, domain, age, sex, marry, house_type, degree, platform, income, amount, duration, periods, risk_score, model_score_a, model_score_b, loan_amount_ratio, phone_used_time, employer, label, loss_rate, loaded_at FROM apps
WHERE apply_date BETWEEN 10000101 AND 99991231
  AND try_strptime(CAST(apply_date AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND amount IS NOT NULL AND (isfinite(amount) OR isinf(amount)) AND amount > 0
  AND periods IS NOT NULL AND periods > 0
