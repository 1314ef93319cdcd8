-- What the users of each application had done in the app before its day, by joining every application with all their events.
WITH e AS (
  SELECT DISTINCT event_id, uid, app_id, event_ts, ingest_ts, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS token FROM behavior_events
), a AS (
  SELECT * FROM (SELECT DISTINCT app_id, apply_date, label, try_strptime(CAST(apply_date AS VARCHAR), '%Y%m%d') AS d
                 FROM applications WHERE apply_date BETWEEN 10000101 AND 99991231) t WHERE d IS NOT NULL
), k AS (
  SELECT a.app_id, p.uid, apply_date, label, token, event_ts, event_id,
         row_number() OVER (PARTITION BY a.app_id, p.uid ORDER BY event_ts DESC, event_id DESC) AS back
  FROM a JOIN (SELECT DISTINCT app_id, uid FROM e) p ON p.app_id = a.app_id
  JOIN e ON e.uid = p.uid AND e.event_ts < a.d AND e.ingest_ts < a.d AND token <> ''
)
SELECT app_id, uid, any_value(apply_date) AS snapshot_date, count(*)::BIGINT AS n_events,
       string_agg(token, ';' ORDER BY event_ts, event_id) FILTER (back <= 36) AS sequence, max(label) AS label
FROM k GROUP BY app_id, uid
