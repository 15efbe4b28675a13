-- Top ten (source, category) pairs by page views, blanks relabelled first.
WITH pv AS (
  SELECT project_id,
         CASE WHEN ref_source = '' THEN 'Direct' ELSE ref_source END AS source,
         CASE WHEN ref_source_category = '' THEN 'direct' ELSE ref_source_category END AS category
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (SELECT project_id, source, category, count(*) AS views FROM pv GROUP BY ALL),
t AS (SELECT project_id, count(*) AS total FROM pv GROUP BY project_id),
r AS (
  SELECT c.*, 100.0::DOUBLE * views / total AS percent,
         row_number() OVER (PARTITION BY c.project_id ORDER BY views DESC, source, category) AS rank
  FROM c JOIN t USING (project_id))
SELECT project_id, CAST(rank AS INTEGER) AS rank, source, category, views, percent
FROM r WHERE rank <= 10
