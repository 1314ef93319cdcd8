-- Seeded 80/20 split of user sequences by a keyed draw on uid.
WITH seqs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid) AS rn FROM track_sequences) t WHERE rn = 1 AND sequence IS NOT NULL
)
SELECT uid, CASE WHEN (CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(uid AS VARCHAR), chr(0)))), 1, 8)) AS BIGINT) / 4294967296.0) < 0.2 THEN 'test' ELSE 'train' END AS side FROM seqs
