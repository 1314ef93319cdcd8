-- The last 50 raw ';' parts of each sequence, space-joined and stripped.
WITH seqs AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY uid) AS rn FROM track_sequences) t WHERE rn = 1 AND sequence IS NOT NULL
), p AS (SELECT uid, snapshot_date, label, string_split(sequence, ';') AS parts FROM seqs)
SELECT uid, snapshot_date,
       regexp_replace(array_to_string(CASE WHEN len(parts) > 50 THEN parts[len(parts) - 49:] ELSE parts END, ' '), '^\s+|\s+$', '', 'g') AS feature,
       label
FROM p
