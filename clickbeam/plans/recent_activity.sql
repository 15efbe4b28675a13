-- Activity panel per project from its twenty latest events, plus 30-minute visitors.
WITH last20 AS (
  SELECT * FROM (
    SELECT project_id, event_id, ts, country,
           CASE WHEN path <> '' THEN path WHEN url <> '' THEN url ELSE '/' END AS page,
           row_number() OVER (PARTITION BY project_id ORDER BY ts DESC, event_id DESC) AS r
    FROM web_events WHERE ts <= TIMESTAMPTZ '2026-03-31 23:59:59+00') WHERE r <= 20),
latest AS (SELECT project_id, list(event_id ORDER BY r) FILTER (WHERE r <= 10) AS latest_events
           FROM last20 GROUP BY project_id),
pages AS (
  SELECT project_id, list(page ORDER BY n DESC, page) FILTER (WHERE pr <= 8) AS top_pages FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, page) AS pr FROM (
      SELECT project_id, page, count(*) AS n FROM last20 GROUP BY ALL)) GROUP BY project_id),
countries AS (
  SELECT project_id, list(country ORDER BY n DESC, country) FILTER (WHERE cr <= 5) AS top_countries FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY n DESC, country) AS cr FROM (
      SELECT project_id, country, count(*) AS n FROM last20 WHERE country <> '' GROUP BY ALL)) GROUP BY project_id),
active AS (
  SELECT project_id, count(DISTINCT anon_id) AS active_visitors FROM web_events
  WHERE ts BETWEEN TIMESTAMPTZ '2026-03-31 23:59:59+00' - INTERVAL 30 MINUTE AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id)
SELECT l.project_id, l.latest_events, coalesce(p.top_pages, []) AS top_pages,
       coalesce(c.top_countries, []) AS top_countries, coalesce(a.active_visitors, 0) AS active_visitors
FROM latest l LEFT JOIN pages p USING (project_id) LEFT JOIN countries c USING (project_id)
LEFT JOIN active a USING (project_id)
