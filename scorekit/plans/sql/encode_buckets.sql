-- Number of age boundaries at or below each contact's age (left-closed buckets).
SELECT contact_id, CAST(CASE WHEN age IS NULL THEN NULL ELSE len(list_filter([18, 25, 30, 35, 40, 45, 50, 55, 60, 65], lambda b: b <= age)) END AS INTEGER) AS bucket FROM campaign_contacts
