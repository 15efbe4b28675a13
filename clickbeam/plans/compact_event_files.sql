-- Rows and distinct events per event month, unchanged by compaction.
SELECT CAST(year(ts AT TIME ZONE 'UTC') * 100 + month(ts AT TIME ZONE 'UTC') AS INTEGER) AS event_month,
       count(*) AS rows, count(DISTINCT event_id) AS events
FROM web_events GROUP BY 1
