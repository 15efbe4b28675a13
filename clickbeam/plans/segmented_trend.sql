WITH rows AS (SELECT project_id, date_trunc('week', ts) AS bucket, anon_id, coalesce(props_string['term'], '') AS term FROM web_events
              WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' AND event_name = 'search'
                AND props_number['position'] > 5 AND props_number['position'] < 35 AND NOT isnan(props_number['position']))
SELECT project_id, bucket, count(*) AS events, count(DISTINCT anon_id) AS unique_users, histogram(term) AS breakdown FROM rows GROUP BY ALL
