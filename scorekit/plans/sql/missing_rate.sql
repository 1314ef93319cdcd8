-- Share of missing and of valid cells in every application column.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
)
SELECT 'applicant_id' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN applicant_id IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (applicant_id IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'apply_date' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN apply_date IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (apply_date IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'first_pay_date' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN first_pay_date IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (first_pay_date IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'product' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN product IS NULL OR length(product) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (product IS NULL OR length(product) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'channel' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN channel IS NULL OR length(channel) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (channel IS NULL OR length(channel) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'domain' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN domain IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (domain IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN age IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (age IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'sex' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN sex IS NULL OR length(sex) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (sex IS NULL OR length(sex) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'marry' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN marry IS NULL OR length(marry) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (marry IS NULL OR length(marry) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'house_type' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN house_type IS NULL OR length(house_type) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (house_type IS NULL OR length(house_type) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'degree' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN degree IS NULL OR length(degree) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (degree IS NULL OR length(degree) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'platform' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN platform IS NULL OR length(platform) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (platform IS NULL OR length(platform) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'income' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN income IS NULL OR (NOT isfinite(income) AND NOT isinf(income)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (income IS NULL OR (NOT isfinite(income) AND NOT isinf(income))) OR isinf(income) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'amount' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN amount IS NULL OR (NOT isfinite(amount) AND NOT isinf(amount)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (amount IS NULL OR (NOT isfinite(amount) AND NOT isinf(amount))) OR isinf(amount) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'duration' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN duration IS NULL OR (NOT isfinite(duration) AND NOT isinf(duration)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (duration IS NULL OR (NOT isfinite(duration) AND NOT isinf(duration))) OR isinf(duration) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'periods' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN periods IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (periods IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'risk_score' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN risk_score IS NULL OR (NOT isfinite(risk_score) AND NOT isinf(risk_score)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (risk_score IS NULL OR (NOT isfinite(risk_score) AND NOT isinf(risk_score))) OR isinf(risk_score) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'model_score_a' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN model_score_a IS NULL OR (NOT isfinite(model_score_a) AND NOT isinf(model_score_a)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (model_score_a IS NULL OR (NOT isfinite(model_score_a) AND NOT isinf(model_score_a))) OR isinf(model_score_a) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'model_score_b' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN model_score_b IS NULL OR (NOT isfinite(model_score_b) AND NOT isinf(model_score_b)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (model_score_b IS NULL OR (NOT isfinite(model_score_b) AND NOT isinf(model_score_b))) OR isinf(model_score_b) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'loan_amount_ratio' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN loan_amount_ratio IS NULL OR (NOT isfinite(loan_amount_ratio) AND NOT isinf(loan_amount_ratio)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (loan_amount_ratio IS NULL OR (NOT isfinite(loan_amount_ratio) AND NOT isinf(loan_amount_ratio))) OR isinf(loan_amount_ratio) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'phone_used_time' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN phone_used_time IS NULL OR (NOT isfinite(phone_used_time) AND NOT isinf(phone_used_time)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (phone_used_time IS NULL OR (NOT isfinite(phone_used_time) AND NOT isinf(phone_used_time))) OR isinf(phone_used_time) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'employer' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN employer IS NULL OR length(employer) = 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (employer IS NULL OR length(employer) = 0) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'label' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (label IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'loss_rate' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN loss_rate IS NULL OR (NOT isfinite(loss_rate) AND NOT isinf(loss_rate)) THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (loss_rate IS NULL OR (NOT isfinite(loss_rate) AND NOT isinf(loss_rate))) OR isinf(loss_rate) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
UNION ALL SELECT 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END)::DOUBLE / count(*) AS missing_share, sum(CASE WHEN (loaded_at IS NULL) THEN 0 ELSE 1 END)::DOUBLE / count(*) AS valid_share FROM apps
