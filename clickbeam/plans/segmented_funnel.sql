WITH ev AS (SELECT DISTINCT project_id, anon_id, ts, event_id, event_name, ua_device_type, floor(epoch(ts)) AS t,
              CASE event_name WHEN 'page_view' THEN 1 WHEN 'search' THEN 2 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END AS k,
              props_number['position'] AS position
            FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
r AS (SELECT * FROM ev WHERE k IN (1, 3, 4) OR (k = 2 AND position < 20 AND NOT isnan(position))),
s2 AS (SELECT b.project_id, b.anon_id, b.ts, b.event_id, max(a.t) AS st FROM r b JOIN r a
       ON a.k = 1 AND a.project_id = b.project_id AND a.anon_id = b.anon_id AND (a.ts, a.event_id) < (b.ts, b.event_id) AND b.t <= a.t + 604800
       WHERE b.k = 2 GROUP BY ALL),
s3 AS (SELECT b.project_id, b.anon_id, b.ts, b.event_id, max(a.st) AS st FROM r b JOIN s2 a
       ON a.project_id = b.project_id AND a.anon_id = b.anon_id AND (a.ts, a.event_id) < (b.ts, b.event_id) AND b.t <= a.st + 604800
       WHERE b.k = 3 GROUP BY ALL),
s4 AS (SELECT b.project_id, b.anon_id FROM r b JOIN s3 a
       ON a.project_id = b.project_id AND a.anon_id = b.anon_id AND (a.ts, a.event_id) < (b.ts, b.event_id) AND b.t <= a.st + 604800 WHERE b.k = 4),
levels AS (SELECT project_id, anon_id, max(l) AS level FROM (SELECT project_id, anon_id, 1 AS l FROM r WHERE k = 1 UNION ALL SELECT project_id, anon_id, 2 FROM s2
           UNION ALL SELECT project_id, anon_id, 3 FROM s3 UNION ALL SELECT project_id, anon_id, 4 FROM s4) GROUP BY ALL),
segments AS (SELECT DISTINCT ON (project_id, anon_id) project_id, anon_id, coalesce(nullif(ua_device_type, ''), 'unknown') AS segment
             FROM ev WHERE k = 1 ORDER BY project_id, anon_id, ts, event_id),
counts AS (SELECT project_id, segment, step, count(*) FILTER (level >= step) AS visitors
           FROM levels JOIN segments USING (project_id, anon_id), (SELECT unnest([1, 2, 3, 4]) AS step) GROUP BY ALL),
rates AS (SELECT *, lag(visitors) OVER w AS prev, first_value(visitors) OVER w AS first, last_value(visitors) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last
          FROM counts WINDOW w AS (PARTITION BY project_id, segment ORDER BY step)),
report AS (SELECT *, CASE WHEN step = 1 THEN 100 WHEN prev > 0 THEN 100 * visitors / prev ELSE 0 END::DOUBLE AS conversion_rate,
             CASE WHEN step > 1 AND prev > 0 THEN 100 - 100 * visitors / prev ELSE 0 END::DOUBLE AS drop_off_rate FROM rates)
SELECT project_id, segment, step, ['page_view', 'search', 'add_to_cart', 'purchase'][step] AS event_name, visitors, conversion_rate, drop_off_rate,
  CASE WHEN step > 1 THEN prev - visitors ELSE 0 END AS lost, (100 * last / first)::DOUBLE AS overall_conversion,
  max(CASE WHEN step > 1 THEN drop_off_rate END) OVER (PARTITION BY project_id, segment) AS biggest_drop_off
FROM report
