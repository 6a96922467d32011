SELECT r.poll_id, c.table_name, c.site_id,
    CASE WHEN e.poll_id IS NULL THEN 'absent' ELSE 'not_ok' END AS reason, e.status AS source_status
FROM {{status_reports}} r
JOIN table_config c USING (site_id)
LEFT JOIN {{parse_status_reports}} e ON e.poll_id = r.poll_id AND e.table_name = upper(c.table_name)
WHERE enabled AND r.finish <> '' AND e.status IS DISTINCT FROM 'OK'
