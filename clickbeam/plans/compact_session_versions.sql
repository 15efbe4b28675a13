-- Latest receive-date snapshot per session: version = last receive date, count = all rows.
SELECT project_id, session_id,
       CAST(strftime(max(received_at) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS version,
       count(*) AS events_count
FROM web_events GROUP BY project_id, session_id
