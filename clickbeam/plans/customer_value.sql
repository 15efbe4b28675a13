WITH owners AS (SELECT project_id, anon_id, max_by(user_id, struct_pack(t := ts, i := event_id)) FILTER (user_id != '') AS user_id FROM web_events GROUP BY ALL),
orders AS (SELECT DISTINCT ON (event_id) project_id, anon_id, ts, coalesce(revenue, 0) AS revenue, coalesce(nullif(upper(trim(currency)), ''), 'USD') AS currency
           FROM web_events WHERE event_name = 'purchase')
SELECT project_id, coalesce(user_id, anon_id) AS customer_id, user_id IS NOT NULL AS identified, currency,
  count(*) FILTER (revenue >= 0) AS purchases, count(*) FILTER (revenue < 0) AS refunds,
  coalesce(sum(revenue) FILTER (revenue >= 0), 0) AS gross_revenue, coalesce(-sum(revenue) FILTER (revenue < 0), 0) AS refunded, sum(revenue) AS lifetime_value,
  min(ts) FILTER (revenue >= 0) AS first_purchase_at, max(ts) FILTER (revenue >= 0) AS last_purchase_at
FROM orders JOIN owners USING (project_id, anon_id) GROUP BY 1, 2, 3, 4
