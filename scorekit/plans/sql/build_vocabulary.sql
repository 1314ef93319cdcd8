-- Token vocabulary: ids from 1 by count descending then token, capped at 5000, plus 'unk'.
WITH seqs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid) AS rn FROM track_sequences) t WHERE rn = 1 AND sequence IS NOT NULL
), toks AS (SELECT uid, snapshot_date, list_filter(list_transform(string_split(sequence, ';'), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: length(t) > 0) AS toks FROM seqs),
cnt AS (SELECT token, count(*) AS c FROM (SELECT unnest(toks) AS token FROM toks) GROUP BY token),
voc AS (SELECT token, CAST(row_number() OVER (ORDER BY c DESC, token) AS INTEGER) AS id, CAST(c AS BIGINT) AS count FROM cnt QUALIFY id <= 5000)
SELECT token, id, count FROM voc
UNION ALL SELECT 'unk' AS token, CAST(count(*) + 1 AS INTEGER) AS id, CAST(NULL AS BIGINT) AS count FROM voc
