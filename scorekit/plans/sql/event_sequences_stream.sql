-- Per user: event count, first and last event time and the last 100 tokens in event order.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM behavior_events) t WHERE rn = 1
), tk AS (SELECT uid, event_id, event_ts, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS token FROM ev),
ok AS (SELECT * FROM tk WHERE token IS NOT NULL AND length(token) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY event_ts DESC, event_id DESC) AS rd FROM ok)
SELECT uid, CAST(count(*) AS BIGINT) AS n_events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       string_agg(token, ';' ORDER BY event_ts, event_id) FILTER (WHERE rd <= 100) AS sequence
FROM r GROUP BY uid
