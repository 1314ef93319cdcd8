-- Five evenly spaced events from each user's history ordered by event time, then event_id.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM behavior_events) t WHERE rn = 1
), p AS (
  SELECT uid, event_id, event_type, row_number() OVER (PARTITION BY uid ORDER BY event_ts, event_id) - 1 AS p,
         count(*) OVER (PARTITION BY uid) // 7 AS step
  FROM ev
)
SELECT uid, CAST(CASE WHEN step > 0 THEN p // step ELSE p + 1 END AS INTEGER) AS pick, event_id, event_type FROM p
WHERE CASE WHEN step > 0 THEN p > 0 AND p % step = 0 AND p <= 5 * step ELSE p < 5 END
