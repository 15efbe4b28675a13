-- Signed-in user id carried forward from identify/sign_up/login until logout.
WITH e AS (
  SELECT DISTINCT event_id, project_id, anon_id, ts, event_name, user_id FROM web_events),
m AS (
  SELECT *,
         event_name IN ('identify', 'sign_up', 'login') AND coalesce(user_id, '') <> '' AS setter,
         CASE WHEN event_name IN ('identify', 'sign_up', 'login') AND coalesce(user_id, '') <> ''
              THEN {'uid': user_id}
              WHEN event_name = 'logout' THEN {'uid': NULL::VARCHAR} END AS state
  FROM e),
c AS (
  SELECT *, last_value(state IGNORE NULLS) OVER (
              PARTITION BY project_id, anon_id ORDER BY ts, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM m)
SELECT event_id, project_id, anon_id, CASE WHEN setter THEN user_id ELSE before.uid END AS resolved_user_id
FROM c
