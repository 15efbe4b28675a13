-- The ten busiest workspaces since midnight seven days before the evaluation instant.
WITH c AS (
  SELECT workspace_id, count(*) AS events FROM web_events
  WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' GROUP BY workspace_id),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, workspace_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.workspace_id, w.name, events
FROM r LEFT JOIN workspaces w USING (workspace_id) WHERE rank <= 10
