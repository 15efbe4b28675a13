-- The twenty most viewed paths per project with at least ten views.
WITH c AS (
  SELECT project_id, path, count(*) AS views FROM web_events
  WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id, path HAVING count(*) >= 10),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY views DESC, path) AS rank FROM c)
SELECT project_id, CAST(rank AS INTEGER) AS rank, path, views FROM r WHERE rank <= 20
