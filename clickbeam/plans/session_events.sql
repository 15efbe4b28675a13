-- Every event of the visitor's first session in the period, oldest first.
WITH first AS (
  SELECT session_id FROM web_events WHERE anon_id = 'a9c41e07d2b85f36' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  ORDER BY ts, event_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY ts, event_id) AS INTEGER) AS seq, event_id, ts, event_name, anon_id, path
FROM web_events WHERE session_id = (SELECT session_id FROM first)
