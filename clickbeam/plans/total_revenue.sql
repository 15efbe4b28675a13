-- Revenue of every event over the trailing 30 days.
SELECT project_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id
