-- Top ten paths by page views with sessions, time to next page view and entry bounce.
WITH pv AS (
  SELECT project_id, session_id, path, ts, event_id
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
seq AS (
  SELECT *,
         lead(ts) OVER (PARTITION BY project_id, session_id ORDER BY ts, event_id) AS next_ts,
         row_number() OVER (PARTITION BY project_id, session_id ORDER BY ts, event_id) AS pos
  FROM pv),
per_path AS (
  SELECT project_id, path, count(*) AS views, count(DISTINCT session_id) AS sessions,
         coalesce(avg(floor(epoch(next_ts)) - floor(epoch(ts))), 0)::DOUBLE AS avg_time_seconds
  FROM seq GROUP BY project_id, path),
sess AS (
  SELECT project_id, session_id, count(*) AS pages, max(CASE WHEN pos = 1 THEN path END) AS entry
  FROM seq GROUP BY project_id, session_id),
bounce AS (
  SELECT project_id, entry AS path,
         100.0::DOUBLE * count(*) FILTER (WHERE pages <= 1) / count(*) AS bounce_rate
  FROM sess GROUP BY project_id, entry),
ranked AS (
  SELECT p.*, coalesce(b.bounce_rate, 0.0) AS bounce_rate,
         row_number() OVER (PARTITION BY p.project_id ORDER BY views DESC, p.path) AS rank
  FROM per_path p LEFT JOIN bounce b ON p.project_id = b.project_id AND p.path = b.path)
SELECT project_id, CAST(rank AS INTEGER) AS rank, path, views, sessions, avg_time_seconds, bounce_rate
FROM ranked WHERE rank <= 10
