WITH ev AS (SELECT DISTINCT ON (event_id) project_id, anon_id, ts, event_id, event_name, coalesce(revenue, 0) AS revenue,
              coalesce(nullif(utm['source'], ''), nullif(utm['utm_source'], ''), '') AS source,
              coalesce(nullif(utm['medium'], ''), nullif(utm['utm_medium'], ''), '') AS medium,
              coalesce(nullif(utm['campaign'], ''), nullif(utm['utm_campaign'], ''), '') AS campaign FROM web_events),
purchases AS (SELECT * FROM ev WHERE event_name = 'purchase'
              AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
touched AS (SELECT p.event_id, any_value(p.project_id) AS project_id, any_value(p.revenue) AS revenue,
              min_by(struct_pack(s := t.source, m := t.medium, c := t.campaign), struct_pack(t := t.ts, i := t.event_id)) AS first,
              max_by(struct_pack(s := t.source, m := t.medium, c := t.campaign), struct_pack(t := t.ts, i := t.event_id)) AS last
            FROM purchases p LEFT JOIN ev t ON t.project_id = p.project_id AND t.anon_id = p.anon_id AND t.source != ''
              AND t.ts >= p.ts - INTERVAL 30 DAY AND (t.ts, t.event_id) <= (p.ts, p.event_id) GROUP BY p.event_id),
credits AS (SELECT project_id, first AS touch, 1 AS f, 0 AS l, revenue FROM touched
            UNION ALL SELECT project_id, last, 0, 1, revenue FROM touched)
SELECT project_id, coalesce(touch.s, '') AS source, coalesce(touch.m, '') AS medium, coalesce(touch.c, '') AS campaign,
  sum(f) AS first_touch_purchases, sum(f * revenue) AS first_touch_revenue,
  sum(l) AS last_touch_purchases, sum(l * revenue) AS last_touch_revenue
FROM credits GROUP BY 1, 2, 3, 4
