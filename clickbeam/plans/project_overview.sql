-- The overview page per project: totals, engagement, new-user share, top page and source.
WITH r AS (SELECT * FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
totals AS (
  SELECT project_id, count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         count(DISTINCT session_id) AS sessions, count(DISTINCT anon_id) AS visitors,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
         100.0::DOUBLE * count(*) FILTER (WHERE event_name = 'page_view' AND is_new_session)
           / count(DISTINCT anon_id) AS new_user_share
  FROM r GROUP BY project_id),
s AS (
  SELECT project_id, session_id, count(*) FILTER (WHERE event_name = 'page_view') AS pv,
         floor(epoch(max(ts))) - floor(epoch(min(ts))) AS duration
  FROM r GROUP BY project_id, session_id),
engagement AS (
  SELECT project_id, 100.0::DOUBLE * count(*) FILTER (WHERE pv <= 1) / count(*) AS bounce_rate,
         avg(duration)::DOUBLE AS avg_duration_seconds
  FROM s GROUP BY project_id),
paths AS (
  SELECT project_id, path, row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, path) AS rn
  FROM r WHERE event_name = 'page_view' GROUP BY project_id, path),
sources AS (
  SELECT project_id, src,
         row_number() OVER (PARTITION BY project_id ORDER BY count(*) DESC, src, cat) AS rn
  FROM (SELECT project_id,
               CASE WHEN ref_source = '' THEN 'Direct' ELSE ref_source END AS src,
               CASE WHEN ref_source_category = '' THEN 'direct' ELSE ref_source_category END AS cat
        FROM r WHERE event_name = 'page_view') GROUP BY project_id, src, cat)
SELECT t.project_id, events, page_views, sessions, visitors, total_revenue, bounce_rate,
       avg_duration_seconds, new_user_share, p.path AS top_path, so.src AS top_source
FROM totals t JOIN engagement e USING (project_id)
LEFT JOIN (SELECT * FROM paths WHERE rn = 1) p USING (project_id)
LEFT JOIN (SELECT * FROM sources WHERE rn = 1) so USING (project_id)
