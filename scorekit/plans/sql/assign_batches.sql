-- A keyed permutation of contacts per epoch (0, 1, 2), cut into batches of 24.
WITH e AS (SELECT c.contact_id, r.epoch FROM campaign_contacts c, range(0, 3) r(epoch)),
u AS (SELECT contact_id, epoch, (CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(epoch AS VARCHAR), chr(0)), coalesce(CAST(contact_id AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) / 4294967296.0) AS u FROM e),
p AS (SELECT contact_id, epoch, row_number() OVER (PARTITION BY epoch ORDER BY u, contact_id) - 1 AS position FROM u)
SELECT contact_id, CAST(epoch AS INTEGER) AS epoch, CAST(position AS BIGINT) AS position, CAST(position // 24 AS BIGINT) AS batch FROM p
