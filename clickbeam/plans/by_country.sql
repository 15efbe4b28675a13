-- Top 10 values of country by page views; blank shown as 'Unknown'.
WITH pv AS (
  SELECT project_id, CASE WHEN country = '' THEN 'Unknown' ELSE country END AS country
  FROM web_events WHERE event_name = 'page_view' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
c AS (SELECT project_id, country, count(*) AS views FROM pv GROUP BY ALL),
r AS (
  SELECT project_id, country, views,
         100.0::DOUBLE * views / sum(views) OVER (PARTITION BY project_id) AS percent,
         row_number() OVER (PARTITION BY project_id ORDER BY views DESC, country) AS rank
  FROM c)
SELECT project_id, CAST(rank AS INTEGER) AS rank, country, views, percent FROM r WHERE rank <= 10
