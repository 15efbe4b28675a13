-- One visitor's newest hundred events with their total.
WITH e AS (
  SELECT *, row_number() OVER (ORDER BY ts DESC, event_id DESC) AS rank, count(*) OVER () AS total
  FROM web_events WHERE anon_id = 'a9c41e07d2b85f36')
SELECT CAST(rank AS INTEGER) AS rank, project_id, event_id, ts, event_name, session_id, path, total
FROM e WHERE rank <= 100
