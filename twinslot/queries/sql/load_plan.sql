SELECT c.site_id, c.table_name, primary_key, trim(primary_key, {{white_space}}) = '' AS needs_key,
    CASE WHEN delta <> '' THEN 'delta' ELSE 'full' END AS import_type,
    nullif(delta, '') AS delta_column, CASE WHEN delta <> '' THEN '20260308' END AS delta_from,
    row_count AS source_rows, table_finish
FROM table_config c
JOIN {{parse_status_reports}} e ON e.site_id = c.site_id AND e.table_name = upper(c.table_name)
WHERE enabled AND is_latest AND status = 'OK'
