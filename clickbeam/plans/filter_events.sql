-- Click events whose button_id contains 'btn_1' and whose text is not 'Add'.
SELECT project_id, count(*) AS events FROM web_events
WHERE event_name = 'click' AND ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-03-31 23:59:59+00'
  AND coalesce(props_string['button_id'], '') LIKE '%btn_1%'
  AND coalesce(props_string['text'], '') <> 'Add'
GROUP BY project_id
