-- Remaining rows per event month after dropping rows older than 25 months.
SELECT event_month, count(*) AS rows FROM web_events
WHERE ts + INTERVAL 25 MONTH > TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY event_month
