WITH ev AS (SELECT * FROM web_events WHERE ts BETWEEN '2026-01-01' AND '2026-03-31 23:59:59'),
visitors AS (SELECT project_id, anon_id, bool_or(event_name = 'purchase') AS converts FROM ev GROUP BY ALL),
named AS (
  SELECT project_id, anon_id, ts, event_id, unnest(['country', 'locale', 'ua_device_type', 'ua_browser', 'ref_source_category']) AS property,
         unnest([country, locale, ua_device_type, ua_browser, ref_source_category]) AS value FROM ev
  UNION ALL SELECT project_id, anon_id, ts, event_id, 'user.' || e.key, e.value
  FROM (SELECT project_id, anon_id, ts, event_id, unnest(map_entries(user_props)) AS e FROM ev)),
firsts AS (SELECT project_id, anon_id, property, min_by(value, struct_pack(t := ts, i := event_id)) AS value FROM named WHERE value != '' GROUP BY ALL),
found AS (SELECT project_id, property, value, count(*) AS n, count(*) FILTER (converts) AS c FROM firsts JOIN visitors USING (project_id, anon_id) GROUP BY ALL),
totals AS (SELECT project_id, count(*) AS all_n, count(*) FILTER (converts) AS all_c FROM visitors GROUP BY ALL)
SELECT project_id, property, value, n AS visitors, c AS converted, 100.0 * c / n AS conversion_rate,
  CASE WHEN all_n > n THEN 100.0 * (all_c - c) / (all_n - n) END AS others_rate,
  CASE WHEN all_n > n AND all_c BETWEEN 1 AND all_n - 1
       THEN (c / n - (all_c - c) / (all_n - n)) / sqrt(all_c / all_n * (1 - all_c / all_n) * (1 / n + 1 / (all_n - n))) END AS z_score
FROM found JOIN totals USING (project_id) WHERE n >= 10
