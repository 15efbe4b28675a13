-- Daily events and exact distinct visitors per project over the period.
SELECT project_id, date_trunc('day', ts) AS bucket, count(*) AS events,
       count(DISTINCT anon_id) AS unique_users
FROM web_events
WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY project_id, date_trunc('day', ts)
