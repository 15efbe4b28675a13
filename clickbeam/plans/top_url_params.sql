-- Top twenty non-empty URL parameter pairs per project.
WITH e AS (
  SELECT project_id, unnest(map_entries(utm)) AS kv FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (
  SELECT project_id, kv.key AS key, kv.value AS value, count(*) AS count
  FROM e WHERE kv.value <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY count DESC, key, value) AS rank FROM c)
SELECT project_id, CAST(rank AS INTEGER) AS rank, key, value, count FROM r WHERE rank <= 20
