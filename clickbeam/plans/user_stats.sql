-- Visitor list figures with a 'mailbox' search over ids, email and city.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, anon_id ORDER BY user_id IS NULL, ts, event_id) AS upos,
         row_number() OVER (PARTITION BY project_id, anon_id ORDER BY ts DESC, event_id DESC) AS lpos,
         row_number() OVER (PARTITION BY project_id, anon_id
                            ORDER BY map_contains(user_props, 'email') DESC, ts DESC, event_id DESC) AS epos
  FROM web_events),
p AS (
  SELECT project_id, anon_id, count(*) AS events,
         max(user_id) FILTER (WHERE upos = 1) AS user_id,
         max(user_props['email']) FILTER (WHERE epos = 1 AND map_contains(user_props, 'email')) AS email,
         max(city) FILTER (WHERE lpos = 1) AS city
  FROM o GROUP BY project_id, anon_id)
SELECT project_id, count(*) AS visitors,
       count(*) FILTER (WHERE coalesce(user_id, '') <> '' OR coalesce(email, '') <> '') AS identified,
       CAST(round(avg(events)) AS BIGINT) AS avg_events,
       count(*) FILTER (WHERE contains(lower(anon_id), 'mailbox') OR coalesce(contains(lower(user_id), 'mailbox'), false)
                        OR coalesce(contains(lower(email), 'mailbox'), false) OR coalesce(contains(lower(city), 'mailbox'), false)) AS listed
FROM p GROUP BY project_id
