-- Weekly (Sunday) page-view cohorts and distinct returning visitors per week offset.
WITH firsts AS (
  SELECT project_id, anon_id, CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) AS d
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id, anon_id),
cohorts AS (SELECT project_id, anon_id, d - CAST(dayofweek(d) AS INTEGER) AS cohort_date FROM firsts),
returns AS (
  SELECT c.project_id, c.anon_id, c.cohort_date, CAST(e.ts AT TIME ZONE 'UTC' AS DATE) AS rd
  FROM web_events e JOIN cohorts c ON e.project_id = c.project_id AND e.anon_id = c.anon_id
  WHERE e.event_name = 'page_view' AND CAST(e.ts AT TIME ZONE 'UTC' AS DATE) >= c.cohort_date),
activity AS (
  SELECT project_id, cohort_date, CAST(((rd - CAST(dayofweek(rd) AS INTEGER)) - cohort_date) // 7 AS INTEGER) AS "offset",
         count(DISTINCT anon_id) AS users
  FROM returns GROUP BY 1, 2, 3 HAVING "offset" >= 0 AND "offset" < 8)
SELECT project_id, cohort_date, "offset", users FROM activity
