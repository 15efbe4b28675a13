-- Daily session count, mean duration and bounce rate by session start date.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY workspace_id, project_id, session_id ORDER BY ts, event_id) AS fpos,
            row_number() OVER (PARTITION BY workspace_id, project_id, session_id ORDER BY ts DESC, event_id DESC) AS lpos,
            row_number() OVER (PARTITION BY workspace_id, project_id, session_id ORDER BY user_id IS NULL, ts, event_id) AS upos
  FROM web_events),
s AS (
  SELECT workspace_id, project_id, session_id,
         max(anon_id) FILTER (WHERE fpos = 1) AS anon_id,
         max(user_id) FILTER (WHERE upos = 1) AS user_id,
         min(ts) AS started_at, max(ts) AS ended_at,
         CAST(floor(epoch(max(ts))) - floor(epoch(min(ts))) AS BIGINT) AS duration_seconds,
         max(url) FILTER (WHERE fpos = 1) AS entry_url,
         max(path) FILTER (WHERE fpos = 1) AS entry_path,
         max(url) FILTER (WHERE lpos = 1) AS exit_url,
         max(path) FILTER (WHERE lpos = 1) AS exit_path,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         count(*) AS events_count,
         max(referrer) FILTER (WHERE fpos = 1) AS referrer,
         any_value(utm) FILTER (WHERE fpos = 1) AS utm,
         max(country) FILTER (WHERE fpos = 1) AS country,
         max(ua_browser) FILTER (WHERE fpos = 1) AS ua_browser,
         max(ua_os) FILTER (WHERE fpos = 1) AS ua_os,
         max(ua_device_type) FILTER (WHERE fpos = 1) AS ua_device_type,
         CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,4)) AS revenue,
         bool_or(event_name = 'purchase') AS has_purchase
  FROM o GROUP BY workspace_id, project_id, session_id)
SELECT project_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       avg(duration_seconds)::DOUBLE AS avg_session_duration,
       100.0::DOUBLE * count(*) FILTER (WHERE page_views <= 1 AND duration_seconds < 10) / count(*) AS bounce_rate
FROM s GROUP BY ALL
