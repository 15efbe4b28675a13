-- Engagement per project over sessions clipped to the period.
WITH s AS (
  SELECT project_id, session_id, count(*) FILTER (WHERE event_name = 'page_view') AS pv,
         floor(epoch(max(ts))) - floor(epoch(min(ts))) AS duration
  FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id, session_id),
p AS (
  SELECT project_id, count(*) AS sessions,
         100.0::DOUBLE * count(*) FILTER (WHERE pv <= 1) / count(*) AS bounce_rate,
         avg(duration)::DOUBLE AS avg_duration_seconds,
         sum(pv)::DOUBLE / count(*) AS pages_per_session
  FROM s GROUP BY project_id)
SELECT *, CASE WHEN pages_per_session > 0 THEN avg_duration_seconds / pages_per_session ELSE 0.0 END
          AS time_on_page_seconds
FROM p
