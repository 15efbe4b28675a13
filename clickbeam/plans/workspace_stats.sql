-- Members, projects and stored events per workspace.
SELECT w.workspace_id, w.name,
       (SELECT count(*) FROM memberships m WHERE m.workspace_id = w.workspace_id) AS members,
       (SELECT count(*) FROM projects p WHERE p.workspace_id = w.workspace_id) AS projects,
       (SELECT count(*) FROM web_events e JOIN projects p ON e.project_id = p.project_id
        WHERE p.workspace_id = w.workspace_id) AS events
FROM workspaces w
