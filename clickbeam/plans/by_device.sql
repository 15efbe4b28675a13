-- Page views and share per device; blank shown as 'unknown'; every value kept.
WITH pv AS (
  SELECT project_id, CASE WHEN ua_device_type = '' THEN 'unknown' ELSE ua_device_type END AS device
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (SELECT project_id, device, count(*) AS views FROM pv GROUP BY ALL)
SELECT project_id, device, views, 100.0::DOUBLE * views / sum(views) OVER (PARTITION BY project_id) AS percent
FROM c
