-- Projects and their events per workspace, ownership taken from the project table.
SELECT w.workspace_id,
       (SELECT count(*) FROM projects p WHERE p.workspace_id = w.workspace_id) AS projects,
       (SELECT count(*) FROM web_events e WHERE e.project_id IN
          (SELECT project_id FROM projects p WHERE p.workspace_id = w.workspace_id)) AS events
FROM workspaces w
