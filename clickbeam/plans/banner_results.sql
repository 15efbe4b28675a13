-- Banner events per project, banner and variant, with the click-through rate.
WITH r AS (
  SELECT project_id, event_name, coalesce(banner_id, props_string['banner_id']) AS banner_id,
         coalesce(banner_variant, props_string['variant_id']) AS variant_id
  FROM web_events
  WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00' AND event_name IN ('banner_impression', 'banner_cta_click', 'banner_dismiss'))
SELECT project_id, banner_id, variant_id,
       count(*) FILTER (WHERE event_name = 'banner_impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'banner_cta_click') AS clicks,
       count(*) FILTER (WHERE event_name = 'banner_dismiss') AS dismissals,
       100.0::DOUBLE * count(*) FILTER (WHERE event_name = 'banner_cta_click')
         / nullif(count(*) FILTER (WHERE event_name = 'banner_impression'), 0) AS click_through_rate
FROM r WHERE banner_id IS NOT NULL GROUP BY 1, 2, 3
