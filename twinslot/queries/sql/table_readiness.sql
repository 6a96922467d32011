SELECT site_id, table_name,
    CASE WHEN setup_status IS NULL THEN 'not_configured'
        WHEN setup_status IN ('pending', 'blocked') THEN setup_status ELSE 'ready' END AS readiness,
    CASE WHEN readiness = 'ready' THEN c.primary_key END AS primary_key
FROM {{parse_status_reports}} LEFT JOIN table_config c USING (site_id, table_name)
WHERE is_latest
