-- Newest hundred purchase events per project, with the project's purchase count.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY ts DESC, event_id DESC) AS rank,
         count(*) OVER (PARTITION BY project_id) AS total
  FROM web_events WHERE event_name = 'purchase')
SELECT project_id, CAST(rank AS INTEGER) AS rank, event_id, ts, event_name, anon_id, session_id, path,
       revenue, total
FROM e WHERE rank <= 100
