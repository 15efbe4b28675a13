-- Active banners inside their schedule that have at least one variant.
SELECT b.banner_id, b.project_id, count(*) AS variants, CAST(sum(v.weight) AS BIGINT) AS total_weight
FROM banners b JOIN banner_variants v ON v.banner_id = b.banner_id
WHERE b.status = 'active' AND (b.start_at IS NULL OR b.start_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00')
  AND (b.end_at IS NULL OR b.end_at >= TIMESTAMPTZ '2026-03-31 23:59:59+00')
GROUP BY b.banner_id, b.project_id
