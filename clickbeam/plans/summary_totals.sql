-- Overview totals per project over the period.
SELECT project_id,
       count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT anon_id) AS visitors,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'purchase'), 0) AS DECIMAL(38,4))
         AS purchase_revenue
FROM web_events
WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY project_id
