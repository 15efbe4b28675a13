WITH ev AS (SELECT DISTINCT project_id, anon_id, ts, event_id, event_name FROM web_events
            WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY project_id, anon_id ORDER BY ts, event_id) AS n FROM ev),
ends AS (SELECT s.project_id, s.anon_id, s.n, min(e.n) AS last FROM numbered s JOIN numbered e
         ON e.project_id = s.project_id AND e.anon_id = s.anon_id AND e.n BETWEEN s.n + 1 AND s.n + 4 AND e.event_name = 'purchase'
         WHERE s.event_name = 'page_view' GROUP BY ALL)
SELECT j.project_id, a.n - j.n + 1 AS step, a.event_name AS source, b.event_name AS target, count(*) AS count
FROM ends j JOIN numbered a ON a.project_id = j.project_id AND a.anon_id = j.anon_id AND a.n >= j.n AND a.n < j.last
JOIN numbered b ON b.project_id = a.project_id AND b.anon_id = a.anon_id AND b.n = a.n + 1
GROUP BY ALL HAVING count(*) >= 5
