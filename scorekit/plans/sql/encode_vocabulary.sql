-- One vector per contact: indicator blocks over each categorical vocabulary (slot 0 unknown), then the numbers.
WITH v AS (SELECT
  (SELECT list_sort(list(DISTINCT job) FILTER (WHERE job IS NOT NULL)) FROM campaign_contacts) AS v_job,
  (SELECT list_sort(list(DISTINCT marital) FILTER (WHERE marital IS NOT NULL)) FROM campaign_contacts) AS v_marital,
  (SELECT list_sort(list(DISTINCT education) FILTER (WHERE education IS NOT NULL)) FROM campaign_contacts) AS v_education,
  (SELECT list_sort(list(DISTINCT in_default) FILTER (WHERE in_default IS NOT NULL)) FROM campaign_contacts) AS v_in_default,
  (SELECT list_sort(list(DISTINCT housing) FILTER (WHERE housing IS NOT NULL)) FROM campaign_contacts) AS v_housing,
  (SELECT list_sort(list(DISTINCT loan) FILTER (WHERE loan IS NOT NULL)) FROM campaign_contacts) AS v_loan,
  (SELECT list_sort(list(DISTINCT contact) FILTER (WHERE contact IS NOT NULL)) FROM campaign_contacts) AS v_contact,
  (SELECT list_sort(list(DISTINCT month) FILTER (WHERE month IS NOT NULL)) FROM campaign_contacts) AS v_month,
  (SELECT list_sort(list(DISTINCT poutcome) FILTER (WHERE poutcome IS NOT NULL)) FROM campaign_contacts) AS v_poutcome
)
SELECT c.contact_id, flatten([list_transform(range(0, len(v_job) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_job, job), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_marital) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_marital, marital), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_education) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_education, education), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_in_default) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_in_default, in_default), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_housing) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_housing, housing), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_loan) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_loan, loan), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_contact) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_contact, contact), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_month) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_month, month), 0) THEN 1.0 ELSE 0.0 END), list_transform(range(0, len(v_poutcome) + 1), lambda i: CASE WHEN i = coalesce(list_position(v_poutcome, poutcome), 0) THEN 1.0 ELSE 0.0 END), [coalesce(CAST(age AS DOUBLE), 0.0), coalesce(CAST(balance AS DOUBLE), 0.0), coalesce(CAST(day AS DOUBLE), 0.0), coalesce(CAST(duration AS DOUBLE), 0.0), coalesce(CAST(campaign AS DOUBLE), 0.0), coalesce(CAST(pdays AS DOUBLE), 0.0), coalesce(CAST(previous AS DOUBLE), 0.0)]]) AS features
FROM campaign_contacts c, v
