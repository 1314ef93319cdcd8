-- Token ids per user sequence (unknown id one past the vocabulary), last 50 kept, left-padded with 0.
WITH seqs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid) AS rn FROM track_sequences) t WHERE rn = 1 AND sequence IS NOT NULL
), toks AS (SELECT uid, snapshot_date, list_filter(list_transform(string_split(sequence, ';'), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: length(t) > 0) AS toks FROM seqs),
cnt AS (SELECT token, count(*) AS c FROM (SELECT unnest(toks) AS token FROM toks) GROUP BY token),
voc AS (SELECT token, CAST(row_number() OVER (ORDER BY c DESC, token) AS INTEGER) AS id, CAST(c AS BIGINT) AS count FROM cnt QUALIFY id <= 5000),
unk AS (SELECT CAST(count(*) + 1 AS INTEGER) AS unk FROM voc),
e AS (SELECT uid, snapshot_date, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS i FROM toks),
ids AS (
  SELECT e.uid, e.snapshot_date, list(coalesce(voc.id, (SELECT unk FROM unk)) ORDER BY e.i) AS ids
  FROM e LEFT JOIN voc ON voc.token = e.token GROUP BY e.uid, e.snapshot_date
), tail AS (
  SELECT t.uid, t.snapshot_date, coalesce(CASE WHEN len(ids.ids) > 50 THEN ids.ids[len(ids.ids) - 49:] ELSE ids.ids END, []) AS tl
  FROM toks t LEFT JOIN ids ON ids.uid = t.uid AND ids.snapshot_date = t.snapshot_date
)
SELECT uid, snapshot_date, CAST(list_concat(list_transform(range(50 - len(tl)), lambda x: 0), tl) AS INTEGER[]) AS ids FROM tail
