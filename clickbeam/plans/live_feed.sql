-- One live message per stored event (copies included) on its project's channel.
SELECT 'live:' || project_id AS channel, event_id, event_name, event_type,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS timestamp, project_id, anon_id, url,
       country, city, ua_browser AS browser, ua_os AS os, ua_device_type AS device_type
FROM web_events
