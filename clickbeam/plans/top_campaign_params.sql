-- Union of the utm_source, utm_medium and utm_campaign value counts; top twenty per project.
WITH r AS (SELECT project_id, utm FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
u AS (
  SELECT project_id, 'utm_source' AS key, utm['utm_source'] AS value, count(*) AS count
  FROM r WHERE coalesce(utm['utm_source'], '') <> '' GROUP BY ALL
  UNION ALL
  SELECT project_id, 'utm_medium', utm['utm_medium'], count(*)
  FROM r WHERE coalesce(utm['utm_medium'], '') <> '' GROUP BY ALL
  UNION ALL
  SELECT project_id, 'utm_campaign', utm['utm_campaign'], count(*)
  FROM r WHERE coalesce(utm['utm_campaign'], '') <> '' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY count DESC, key, value) AS rank FROM u)
SELECT project_id, CAST(rank AS INTEGER) AS rank, key, value, count FROM ranked WHERE rank <= 20
