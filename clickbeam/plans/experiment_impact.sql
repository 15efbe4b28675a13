WITH ev AS (SELECT DISTINCT ON (event_id) project_id, anon_id, ts, event_id, event_name, coalesce(revenue, 0) AS revenue,
              coalesce(nullif(banner_id, ''), nullif(props_string['banner_id'], '')) AS banner_id,
              coalesce(nullif(banner_variant, ''), nullif(props_string['variant_id'], '')) AS variant_id FROM web_events),
seen AS (SELECT DISTINCT ON (project_id, anon_id, banner_id) * FROM ev
         WHERE event_name = 'banner_impression' AND banner_id IS NOT NULL AND variant_id IS NOT NULL
         ORDER BY project_id, anon_id, banner_id, ts, event_id),
visitors AS (SELECT s.project_id, s.banner_id, s.variant_id, s.anon_id, count(p.event_id) > 0 AS converted, coalesce(sum(p.revenue), 0) AS revenue
             FROM seen s LEFT JOIN ev p ON p.event_name = 'purchase' AND p.project_id = s.project_id AND p.anon_id = s.anon_id
               AND (p.ts, p.event_id) > (s.ts, s.event_id) GROUP BY ALL),
results AS (SELECT project_id, banner_id, variant_id, count(*) AS visitors, count(*) FILTER (converted) AS converted, sum(revenue) AS revenue
            FROM visitors GROUP BY ALL),
controls AS (SELECT banner_id, min(variant_id) AS variant_id FROM banner_variants WHERE lower(name) = 'control' GROUP BY ALL),
compared AS (SELECT r.*, r.converted / r.visitors AS p, c.visitors AS m, c.converted / c.visitors AS c,
               (r.converted + c.converted) / (r.visitors + c.visitors) AS s
             FROM results r LEFT JOIN (results c JOIN controls k ON k.banner_id = c.banner_id AND k.variant_id = c.variant_id)
               ON c.project_id = r.project_id AND c.banner_id = r.banner_id)
SELECT project_id, banner_id, variant_id, visitors, converted, 100 * p AS conversion_rate, revenue,
  CASE WHEN c > 0 THEN 100 * (p - c) / c END AS lift,
  CASE WHEN s > 0 AND s < 1 THEN (p - c) / sqrt(s * (1 - s) * (1 / visitors + 1 / m)) END AS z_score
FROM compared
