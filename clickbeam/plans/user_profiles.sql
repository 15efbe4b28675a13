-- Lifetime profile per visitor.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, anon_id ORDER BY user_id IS NULL, ts, event_id) AS upos
  FROM web_events)
SELECT project_id, anon_id, max(user_id) FILTER (WHERE upos = 1) AS user_id,
       min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT session_id) AS sessions,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM o GROUP BY project_id, anon_id
