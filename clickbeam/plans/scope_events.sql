-- Events per known project in March 2026 (date-only end = 23:59:59).
SELECT p.workspace_id, p.project_id,
       (SELECT count(*) FROM web_events e WHERE e.project_id = p.project_id
          AND e.ts BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00') AS events
FROM projects p
