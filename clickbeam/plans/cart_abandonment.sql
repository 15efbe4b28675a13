-- Sessions with a cart per day of session start, those without a purchase and their cart value.
WITH s AS (
  SELECT project_id, session_id, min(ts) AS started_at,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS adds,
         count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
         sum(CASE event_name WHEN 'add_to_cart' THEN revenue WHEN 'remove_from_cart' THEN -revenue END) AS cart_value
  FROM web_events WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' GROUP BY project_id, session_id)
SELECT project_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS cart_sessions,
       count(*) FILTER (WHERE purchases = 0) AS abandoned_sessions,
       CAST(coalesce(sum(cart_value) FILTER (WHERE purchases = 0 AND cart_value > 0), 0) AS DECIMAL(38,4)) AS abandoned_value,
       100.0::DOUBLE * count(*) FILTER (WHERE purchases = 0) / count(*) AS abandonment_rate
FROM s WHERE adds > 0 GROUP BY 1, 2
