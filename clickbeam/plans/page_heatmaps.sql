WITH rows AS (
  SELECT DISTINCT ON (event_id) project_id, path, coalesce(nullif(ua_device_type, ''), 'unknown') AS device, anon_id, session_id, event_name,
         coalesce(nullif(props_string['button_id'], ''), nullif(props_string['element_text'], ''), '') AS cell,
         CASE WHEN event_name = 'scroll_depth' THEN coalesce(scroll_depth, CASE WHEN NOT isnan(props_number['scroll_depth']) THEN props_number['scroll_depth'] END,
                                                             CASE WHEN NOT isnan(props_number['depth']) THEN props_number['depth'] END) END AS depth
  FROM web_events WHERE event_name IN ('page_view', 'click', 'scroll_depth') AND ts BETWEEN '2026-01-01' AND '2026-03-31 23:59:59'),
clicks AS (SELECT project_id, path, device, cell, count(*) AS n FROM rows WHERE event_name = 'click' GROUP BY ALL),
visits AS (SELECT project_id, path, device, anon_id, session_id, max(depth) AS depth FROM rows GROUP BY ALL)
SELECT project_id, path, device, 'click' AS heatmap_type, cell, n AS count, 100.0 * n / sum(n) OVER (PARTITION BY project_id, path, device) AS share FROM clicks
UNION ALL
SELECT project_id, path, device, 'scroll', d::VARCHAR, count(*) FILTER (depth >= d), 100.0 * count(*) FILTER (depth >= d) / count(*)
FROM visits CROSS JOIN (VALUES (25), (50), (75), (100)) AS depths(d) GROUP BY project_id, path, device, d
