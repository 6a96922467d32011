WITH requested AS (
    SELECT DISTINCT site_id, unnest(['BKPF', 'CSKS']) AS table_name FROM table_config
)
SELECT site_id, table_name,
    CASE
        WHEN enabled IS NOT TRUE THEN 'unknown_table'
        WHEN setup_status IN ('pending', 'blocked') THEN 'not_ready'
        WHEN status IS DISTINCT FROM 'OK' THEN 'missing_tables'
    END AS stop_reason
FROM requested
LEFT JOIN table_config USING (site_id, table_name)
LEFT JOIN (FROM {{parse_status_reports}} WHERE is_latest) USING (site_id, table_name)
