SELECT poll_id, site_id, polled_at, body,
    CASE WHEN json_type(body, '$.start') = 'VARCHAR' THEN body ->> '$.start' ELSE '' END AS started,
    CASE WHEN json_type(body, '$.finish') = 'VARCHAR' THEN body ->> '$.finish' ELSE '' END AS finish,
    row_number() OVER (PARTITION BY site_id ORDER BY polled_at DESC, poll_id DESC) = 1 AS is_latest
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM status_polls)
WHERE http_status = 200 AND json_type(body) = 'OBJECT'
