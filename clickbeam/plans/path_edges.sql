-- The fifty most frequent consecutive page-view pairs per project (counts >= 5).
WITH pv AS (
  SELECT project_id, path,
         lag(path) OVER (PARTITION BY project_id, anon_id ORDER BY ts, event_id) AS source
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (
  SELECT project_id, source, path AS target, count(*) AS count FROM pv
  WHERE source IS NOT NULL AND source <> '' AND source <> path
  GROUP BY ALL HAVING count(*) >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY count DESC, source, target) AS rank FROM c)
SELECT project_id, CAST(rank AS INTEGER) AS rank, source, target, count FROM r WHERE rank <= 50
