-- Inactivity sessions per browser with each project's timeout (default 30 minutes).
WITH e AS (
  SELECT DISTINCT e.event_id, e.project_id, e.anon_id, e.ts,
         coalesce(s.session_timeout_minutes, 30) AS timeout
  FROM web_events e LEFT JOIN project_settings s ON e.project_id = s.project_id),
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY project_id, anon_id ORDER BY ts, event_id) AS prev FROM e),
f AS (
  SELECT *, prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= CAST(timeout AS BIGINT) * 60000000 AS is_session_start
  FROM g)
SELECT event_id, project_id, anon_id,
       CAST(sum(CAST(is_session_start AS INTEGER)) OVER (PARTITION BY project_id, anon_id ORDER BY ts, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_number,
       is_session_start
FROM f
