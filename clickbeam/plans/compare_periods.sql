WITH rows AS (SELECT *, ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS now FROM web_events
              WHERE ts BETWEEN TIMESTAMPTZ '2026-01-29 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
sessions AS (SELECT project_id, now, session_id, count(*) FILTER (event_name = 'page_view') AS views FROM rows GROUP BY ALL),
bounces AS (SELECT project_id, now, 100 * count(*) FILTER (views <= 1) / count(*) AS bounce_rate FROM sessions GROUP BY ALL),
totals AS (SELECT project_id, now, count(DISTINCT anon_id) AS u, count(DISTINCT session_id) AS s, count(*) FILTER (event_name = 'page_view') AS v,
             coalesce(sum(revenue), 0) AS r FROM rows GROUP BY ALL),
periods AS (SELECT *, coalesce(bounce_rate, 0) AS b FROM totals JOIN bounces USING (project_id, now)),
pairs AS (SELECT project_id, coalesce(max(u) FILTER (now), 0) AS u, coalesce(max(s) FILTER (now), 0) AS s, coalesce(max(v) FILTER (now), 0) AS v,
            coalesce(max(b) FILTER (now), 0) AS b, coalesce(max(r) FILTER (now), 0) AS r, coalesce(max(u) FILTER (NOT now), 0) AS pu,
            coalesce(max(s) FILTER (NOT now), 0) AS ps, coalesce(max(v) FILTER (NOT now), 0) AS pv, coalesce(max(b) FILTER (NOT now), 0) AS pb,
            coalesce(max(r) FILTER (NOT now), 0) AS pr FROM periods GROUP BY ALL)
SELECT project_id, u AS unique_users, s AS sessions, v AS page_views, b::DOUBLE AS bounce_rate, r AS revenue, pu AS previous_unique_users, ps AS previous_sessions,
  pv AS previous_page_views, pb::DOUBLE AS previous_bounce_rate, pr AS previous_revenue,
  CASE WHEN pu != 0 THEN 100.0::DOUBLE * (u - pu) / pu END AS unique_users_change, CASE WHEN ps != 0 THEN 100.0::DOUBLE * (s - ps) / ps END AS sessions_change,
  CASE WHEN pv != 0 THEN 100.0::DOUBLE * (v - pv) / pv END AS page_views_change, CASE WHEN pb != 0 THEN 100.0::DOUBLE * (b - pb) / pb END AS bounce_rate_change,
  CASE WHEN pr != 0 THEN 100.0::DOUBLE * (r - pr)::DOUBLE / pr::DOUBLE END AS revenue_change
FROM pairs
