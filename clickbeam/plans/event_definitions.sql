-- Event-name catalogue: first and last seen, rows, and the sorted distinct property keys.
WITH k AS (
  SELECT DISTINCT project_id, event_name, key FROM (
    SELECT project_id, event_name, unnest(map_keys(props_string)) AS key FROM web_events
    UNION ALL SELECT project_id, event_name, unnest(map_keys(props_number)) FROM web_events
    UNION ALL SELECT project_id, event_name, unnest(map_keys(props_bool)) FROM web_events)),
kl AS (SELECT project_id, event_name, list(key ORDER BY key) AS property_keys FROM k GROUP BY 1, 2)
SELECT n.project_id, n.event_name, n.first_seen, n.last_seen, n.events,
       coalesce(kl.property_keys, []) AS property_keys
FROM (SELECT project_id, event_name, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events
      FROM web_events GROUP BY 1, 2) n
LEFT JOIN kl ON kl.project_id = n.project_id AND kl.event_name = n.event_name
