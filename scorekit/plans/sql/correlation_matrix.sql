-- Pearson correlation of every ordered pair of numeric application features over rows where both are finite.
WITH apps AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY app_id) AS rn FROM applications) t WHERE rn = 1
), p AS (
  SELECT 'amount' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(amount, amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(amount, income) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(amount, risk_score) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(amount, model_score_a) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(amount, model_score_b) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(amount, loan_amount_ratio) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'amount' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(amount, phone_used_time) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(amount) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE amount IS NOT NULL AND isfinite(amount) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(income, amount) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(income, income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(income, risk_score) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(income, model_score_a) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(income, model_score_b) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(income, loan_amount_ratio) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'income' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(income, phone_used_time) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(income) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE income IS NOT NULL AND isfinite(income) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(risk_score, amount) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(risk_score, income) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(risk_score, risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(risk_score, model_score_a) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(risk_score, model_score_b) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(risk_score, loan_amount_ratio) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'risk_score' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(risk_score, phone_used_time) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(risk_score) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE risk_score IS NOT NULL AND isfinite(risk_score) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(model_score_a, amount) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(model_score_a, income) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(model_score_a, risk_score) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(model_score_a, model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(model_score_a, model_score_b) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(model_score_a, loan_amount_ratio) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'model_score_a' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(model_score_a, phone_used_time) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(model_score_a) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE model_score_a IS NOT NULL AND isfinite(model_score_a) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(model_score_b, amount) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(model_score_b, income) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(model_score_b, risk_score) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(model_score_b, model_score_a) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(model_score_b, model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(model_score_b, loan_amount_ratio) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'model_score_b' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(model_score_b, phone_used_time) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(model_score_b) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE model_score_b IS NOT NULL AND isfinite(model_score_b) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(loan_amount_ratio, amount) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(loan_amount_ratio, income) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(loan_amount_ratio, risk_score) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(loan_amount_ratio, model_score_a) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(loan_amount_ratio, model_score_b) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(loan_amount_ratio, loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'loan_amount_ratio' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(loan_amount_ratio, phone_used_time) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(loan_amount_ratio) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'amount' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND amount IS NOT NULL AND isfinite(amount)) AS BIGINT) AS n, corr(phone_used_time, amount) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND amount IS NOT NULL AND isfinite(amount)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND amount IS NOT NULL AND isfinite(amount)) AS va, var_pop(amount) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND amount IS NOT NULL AND isfinite(amount)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'income' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND income IS NOT NULL AND isfinite(income)) AS BIGINT) AS n, corr(phone_used_time, income) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND income IS NOT NULL AND isfinite(income)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND income IS NOT NULL AND isfinite(income)) AS va, var_pop(income) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND income IS NOT NULL AND isfinite(income)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'risk_score' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS BIGINT) AS n, corr(phone_used_time, risk_score) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS va, var_pop(risk_score) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND risk_score IS NOT NULL AND isfinite(risk_score)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'model_score_a' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS BIGINT) AS n, corr(phone_used_time, model_score_a) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS va, var_pop(model_score_a) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_a IS NOT NULL AND isfinite(model_score_a)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'model_score_b' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS BIGINT) AS n, corr(phone_used_time, model_score_b) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS va, var_pop(model_score_b) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND model_score_b IS NOT NULL AND isfinite(model_score_b)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'loan_amount_ratio' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS BIGINT) AS n, corr(phone_used_time, loan_amount_ratio) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS va, var_pop(loan_amount_ratio) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND loan_amount_ratio IS NOT NULL AND isfinite(loan_amount_ratio)) AS vb FROM apps
  UNION ALL SELECT 'phone_used_time' AS feature_a, 'phone_used_time' AS feature_b, CAST(count(*) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS BIGINT) AS n, corr(phone_used_time, phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS c, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS va, var_pop(phone_used_time) FILTER (WHERE phone_used_time IS NOT NULL AND isfinite(phone_used_time) AND phone_used_time IS NOT NULL AND isfinite(phone_used_time)) AS vb FROM apps
)
SELECT feature_a, feature_b, n,
       CASE WHEN n < 2 OR va = 0 OR vb = 0 THEN NULL WHEN feature_a = feature_b THEN 1.0 ELSE c END AS corr
FROM p
