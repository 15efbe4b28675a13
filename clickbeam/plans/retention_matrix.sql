-- Cohort size and eight zero-filled weekly return percentages.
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
  FROM returns GROUP BY 1, 2, 3 HAVING "offset" >= 0 AND "offset" < 8),
sizes AS (
  SELECT project_id, cohort_date, coalesce(max(users) FILTER (WHERE "offset" = 0), 0) AS cohort_size,
         max(users) FILTER (WHERE "offset" = 0) AS u0, max(users) FILTER (WHERE "offset" = 1) AS u1, max(users) FILTER (WHERE "offset" = 2) AS u2, max(users) FILTER (WHERE "offset" = 3) AS u3, max(users) FILTER (WHERE "offset" = 4) AS u4, max(users) FILTER (WHERE "offset" = 5) AS u5, max(users) FILTER (WHERE "offset" = 6) AS u6, max(users) FILTER (WHERE "offset" = 7) AS u7
  FROM activity GROUP BY project_id, cohort_date),
matrix AS (
  SELECT project_id, cohort_date, cohort_size,
         [CASE WHEN cohort_size > 0 AND u0 IS NOT NULL THEN 100.0 * u0 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u1 IS NOT NULL THEN 100.0 * u1 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u2 IS NOT NULL THEN 100.0 * u2 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u3 IS NOT NULL THEN 100.0 * u3 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u4 IS NOT NULL THEN 100.0 * u4 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u5 IS NOT NULL THEN 100.0 * u5 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u6 IS NOT NULL THEN 100.0 * u6 / cohort_size ELSE 0.0 END::DOUBLE, CASE WHEN cohort_size > 0 AND u7 IS NOT NULL THEN 100.0 * u7 / cohort_size ELSE 0.0 END::DOUBLE] AS rates
  FROM sizes)
SELECT project_id, cohort_date, cohort_size, rates FROM matrix
