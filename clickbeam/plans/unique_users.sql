-- Distinct visitors per project over the trailing 30 days.
SELECT project_id, count(DISTINCT anon_id) AS unique_users FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id
