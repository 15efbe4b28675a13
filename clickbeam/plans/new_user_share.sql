-- New-session page views per hundred distinct visitors.
SELECT project_id,
       count(*) FILTER (WHERE event_name = 'page_view' AND is_new_session) AS new_sessions,
       count(DISTINCT anon_id) AS visitors,
       100.0::DOUBLE * count(*) FILTER (WHERE event_name = 'page_view' AND is_new_session)
         / count(DISTINCT anon_id) AS new_user_share
FROM web_events
WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
GROUP BY project_id
