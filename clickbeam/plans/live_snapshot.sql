-- Live view: newest events of the last 30 s, visitors of the last 5 min, events per minute.
WITH w AS (SELECT * FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 5 MINUTE AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
r AS (
  SELECT project_id, event_id,
         row_number() OVER (PARTITION BY project_id ORDER BY ts DESC, event_id DESC) AS pos
  FROM w WHERE ts >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 SECOND)
SELECT w.project_id,
       coalesce((SELECT list(event_id ORDER BY pos) FROM r WHERE r.project_id = w.project_id AND pos <= 20), [])
         AS recent_events,
       count(DISTINCT anon_id) AS active_visitors,
       2 * count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 SECOND) AS events_per_minute
FROM w GROUP BY w.project_id
