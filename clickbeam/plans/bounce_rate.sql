-- Sessions with exactly one page view among sessions with any, trailing 30 days.
WITH s AS (
  SELECT project_id, session_id, count(*) AS n FROM web_events
  WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id, session_id)
SELECT project_id, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS bounced,
       100.0::DOUBLE * count(*) FILTER (WHERE n = 1) / count(*) AS bounce_rate
FROM s GROUP BY project_id
