-- Page-view spikes (over +50%) and drops (under -30%) against the day before.
WITH d AS (
  SELECT project_id,
         count(*) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-31') AS today,
         count(*) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-30') AS yesterday
  FROM web_events WHERE event_name = 'page_view' GROUP BY project_id),
a AS (
  SELECT project_id, today, yesterday, 100.0::DOUBLE * (today - yesterday) / yesterday AS change_percent
  FROM d WHERE yesterday > 0)
SELECT project_id, 'anomaly' AS insight_type,
       CASE WHEN change_percent > 50 THEN 'success' ELSE 'warning' END AS severity,
       today, yesterday, change_percent
FROM a WHERE change_percent > 50 OR change_percent < -30
