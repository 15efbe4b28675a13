-- Anomaly, seven-day bounce and daily trend insights for every project.
WITH d AS (
  SELECT project_id,
         count(*) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-31') AS today,
         count(*) FILTER (WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-30') AS yesterday
  FROM web_events WHERE event_name = 'page_view' GROUP BY project_id),
a AS (
  SELECT project_id, today, yesterday, 100.0::DOUBLE * (today - yesterday) / yesterday AS change_percent
  FROM d WHERE yesterday > 0),
b AS (
  SELECT project_id, 100.0::DOUBLE * count(*) FILTER (WHERE n = 1) / count(*) AS rate FROM (
    SELECT project_id, session_id, count(*) AS n FROM web_events
    WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 7 DAY AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
    GROUP BY project_id, session_id) GROUP BY project_id),
p AS (SELECT DISTINCT project_id FROM web_events)
SELECT project_id, 'anomaly' AS insight_type,
       CASE WHEN change_percent > 50 THEN 'success' ELSE 'warning' END AS severity,
       'page_views' AS metric_name, CAST(today AS DOUBLE) AS metric_value, change_percent
FROM a WHERE change_percent > 50 OR change_percent < -30
UNION ALL
SELECT project_id, 'recommendation', 'warning', 'bounce_rate', rate, NULL FROM b WHERE rate > 70
UNION ALL
SELECT p.project_id, 'trend', 'info', 'page_views', CAST(coalesce(d.today, 0) AS DOUBLE), NULL
FROM p LEFT JOIN d USING (project_id)
