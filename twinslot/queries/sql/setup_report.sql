SELECT site_id, run_id,
    count(*) FILTER (setup_status = 'ready' AND status IS DISTINCT FROM 'error') AS tables_ready,
    count(*) FILTER (setup_status = 'ready' AND status IS DISTINCT FROM 'error' AND created)
        AS tables_created,
    count(*) FILTER (setup_status = 'blocked') AS tables_blocked,
    count(*) FILTER (status = 'error' AND setup_status IS DISTINCT FROM 'blocked') AS tables_error
FROM task_results
WHERE job = 'setup'
GROUP BY ALL
