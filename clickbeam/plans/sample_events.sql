-- Events kept per project by the stable 42:sample: hash against the project's sample rate.
SELECT e.project_id, count(*) AS events,
       count(*) FILTER (WHERE CAST(('0x' || substr(md5('42:sample:' || e.event_id), 1, 8)) AS UBIGINT) / 4294967296.0
                              < coalesce(s.sample_rate, 1.0)) AS kept
FROM web_events e LEFT JOIN project_settings s ON e.project_id = s.project_id
GROUP BY e.project_id
