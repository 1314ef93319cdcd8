-- Distinct values per raw intake column; decimal texts merged by numeric value.
WITH l AS (
  SELECT 'amount_raw' AS column_name, amount_raw AS raw FROM intake_raw WHERE amount_raw IS NOT NULL
  UNION ALL SELECT 'income_raw' AS column_name, income_raw AS raw FROM intake_raw WHERE income_raw IS NOT NULL
  UNION ALL SELECT 'rate_raw' AS column_name, rate_raw AS raw FROM intake_raw WHERE rate_raw IS NOT NULL
  UNION ALL SELECT 'apply_date_raw' AS column_name, apply_date_raw AS raw FROM intake_raw WHERE apply_date_raw IS NOT NULL
  UNION ALL SELECT 'count_raw' AS column_name, count_raw AS raw FROM intake_raw WHERE count_raw IS NOT NULL
), v AS (
  SELECT column_name,
         CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num_value,
         CASE WHEN NOT regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN raw END AS text_value
  FROM l
)
SELECT column_name, num_value, text_value, CAST(count(*) AS BIGINT) AS n FROM v GROUP BY ALL
