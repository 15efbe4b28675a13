-- Period totals per project and the sum over days of daily distinct visitors.
WITH r AS (SELECT * FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
daily AS (
  SELECT project_id, count(DISTINCT anon_id) AS u
  FROM r GROUP BY project_id, CAST(ts AT TIME ZONE 'UTC' AS DATE)),
tot AS (
  SELECT project_id, count(*) AS total_events, count(DISTINCT anon_id) AS total_users
  FROM r GROUP BY project_id)
SELECT tot.project_id, total_events, total_users,
       CAST(total_events AS DOUBLE) / total_users AS events_per_user,
       CAST(s.sum_bucket_users AS BIGINT) AS sum_bucket_users
FROM tot JOIN (SELECT project_id, sum(u) AS sum_bucket_users FROM daily GROUP BY project_id) s
  USING (project_id)
