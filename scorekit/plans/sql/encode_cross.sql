-- Hashed cross of the age bucket and job into 1000 buckets.
WITH b AS (SELECT contact_id, job, CAST(CASE WHEN age IS NULL THEN NULL ELSE len(list_filter([18, 25, 30, 35, 40, 45, 50, 55, 60, 65], lambda b: b <= age)) END AS INTEGER) AS age_bucket FROM campaign_contacts)
SELECT contact_id, age_bucket, job, CAST(CAST(('0x' || substr(md5(concat_ws(':', 'levels', coalesce(CAST(age_bucket AS VARCHAR), chr(0)), coalesce(CAST(job AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) % 1000 AS INTEGER) AS "cross" FROM b
