-- Highest purchase-funnel step per visitor (24 h window), found by joining each
-- step's rows to the latest qualifying start of the step before.
WITH r AS (
  SELECT DISTINCT project_id, anon_id, event_id, ts, event_name, floor(epoch(ts)) AS t
  FROM web_events
  WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' AND event_name IN ('page_view', 'add_to_cart', 'begin_checkout', 'purchase')),
s1 AS (SELECT project_id, anon_id, event_id, ts, t, t AS st FROM r WHERE event_name = 'page_view'),
s2 AS (
  SELECT b.project_id, b.anon_id, b.event_id, b.ts, b.t, max(a.st) AS st
  FROM r b JOIN s1 a ON a.project_id = b.project_id AND a.anon_id = b.anon_id
   AND (a.ts < b.ts OR (a.ts = b.ts AND a.event_id < b.event_id))
  WHERE b.event_name = 'add_to_cart' AND b.t <= a.st + 86400
  GROUP BY b.project_id, b.anon_id, b.event_id, b.ts, b.t),
s3 AS (
  SELECT b.project_id, b.anon_id, b.event_id, b.ts, b.t, max(a.st) AS st
  FROM r b JOIN s2 a ON a.project_id = b.project_id AND a.anon_id = b.anon_id
   AND (a.ts < b.ts OR (a.ts = b.ts AND a.event_id < b.event_id))
  WHERE b.event_name = 'begin_checkout' AND b.t <= a.st + 86400
  GROUP BY b.project_id, b.anon_id, b.event_id, b.ts, b.t),
s4 AS (
  SELECT b.project_id, b.anon_id, b.event_id
  FROM r b JOIN s3 a ON a.project_id = b.project_id AND a.anon_id = b.anon_id
   AND (a.ts < b.ts OR (a.ts = b.ts AND a.event_id < b.event_id))
  WHERE b.event_name = 'purchase' AND b.t <= a.st + 86400),
levels AS (
  SELECT project_id, anon_id, CAST(max(k) AS INTEGER) AS level FROM (
    SELECT project_id, anon_id, 1 AS k FROM s1
    UNION ALL SELECT project_id, anon_id, 2 FROM s2
    UNION ALL SELECT project_id, anon_id, 3 FROM s3
    UNION ALL SELECT project_id, anon_id, 4 FROM s4) GROUP BY project_id, anon_id)
SELECT project_id, anon_id, level FROM levels
