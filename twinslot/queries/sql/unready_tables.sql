SELECT site_id, table_name, setup_status, updated_at,
    count(*) FILTER (setup_status = 'blocked') OVER (PARTITION BY site_id) AS site_blocked
FROM table_config
QUALIFY enabled AND setup_status <> 'ready'
