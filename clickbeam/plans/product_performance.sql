-- Cart, checkout and purchase figures per product; name from the product's latest event.
WITH r AS (
  SELECT * FROM web_events
  WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' AND product_id IS NOT NULL
    AND event_name IN ('add_to_cart', 'remove_from_cart', 'begin_checkout', 'purchase')),
latest AS (
  SELECT project_id, product_id, product_name FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, product_id ORDER BY ts DESC, event_id DESC) AS pos
    FROM r) WHERE pos = 1)
SELECT r.project_id, r.product_id, any_value(l.product_name) AS product_name,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS add_to_cart,
       count(*) FILTER (WHERE event_name = 'remove_from_cart') AS remove_from_cart,
       count(*) FILTER (WHERE event_name = 'begin_checkout') AS begin_checkout,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(revenue) FILTER (WHERE event_name = 'purchase'), 0) AS DECIMAL(38,4)) AS revenue,
       100.0::DOUBLE * count(*) FILTER (WHERE event_name = 'purchase')
         / nullif(count(*) FILTER (WHERE event_name = 'add_to_cart'), 0) AS cart_to_purchase_rate
FROM r JOIN latest l ON l.project_id = r.project_id AND l.product_id = r.product_id
GROUP BY r.project_id, r.product_id
