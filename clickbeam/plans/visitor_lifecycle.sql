WITH active AS (SELECT DISTINCT project_id, anon_id, date_trunc('week', ts)::DATE AS week FROM web_events WHERE ts < '2026-04-06'),
firsts AS (SELECT project_id, anon_id, min(week) AS first_week FROM active GROUP BY ALL),
here AS (SELECT a.project_id, a.week, a.week = f.first_week AS is_new, b.week IS NOT NULL AS was_here
         FROM active a JOIN firsts f USING (project_id, anon_id)
         LEFT JOIN active b ON a.project_id = b.project_id AND a.anon_id = b.anon_id AND b.week = a.week - 7),
gone AS (SELECT a.project_id, (a.week + 7)::DATE AS week FROM active a
         WHERE NOT EXISTS (SELECT 1 FROM active b WHERE a.project_id = b.project_id AND a.anon_id = b.anon_id AND b.week = a.week + 7)),
counts AS (SELECT project_id, week, count(*) AS active, count(*) FILTER (is_new) AS new_visitors, count(*) FILTER (was_here) AS retained,
                  count(*) FILTER (NOT is_new AND NOT was_here) AS resurrected, 0 AS dormant FROM here GROUP BY ALL
           UNION ALL SELECT project_id, week, 0, 0, 0, 0, count(*) FROM gone GROUP BY ALL)
SELECT project_id, week, sum(active)::BIGINT AS active, sum(new_visitors)::BIGINT AS new_visitors, sum(retained)::BIGINT AS retained,
       sum(resurrected)::BIGINT AS resurrected, sum(dormant)::BIGINT AS dormant
FROM counts WHERE week BETWEEN '2025-12-29' AND '2026-03-30' GROUP BY ALL
