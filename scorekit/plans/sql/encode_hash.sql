-- Each job level hashed into one of 100 buckets by the md5 of the seeded level text.
SELECT contact_id, job, CAST(CAST(('0x' || substr(md5(concat_ws(':', 'levels', coalesce(CAST(job AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket FROM campaign_contacts
