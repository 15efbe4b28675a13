-- Stored rows per project in February and March 2026.
SELECT project_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM web_events
WHERE ts BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY project_id
