-- Purchases per hundred page views over the trailing 30 days.
SELECT project_id, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       100.0::DOUBLE * count(*) FILTER (WHERE event_name = 'purchase')
         / nullif(count(*) FILTER (WHERE event_name = 'page_view'), 0) AS conversion_rate
FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id
