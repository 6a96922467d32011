SELECT site_id, run_id,
    CASE WHEN tables_failed = 0 THEN 'success' WHEN tables_synced > 0 THEN 'partial' ELSE 'error' END
        AS status,
    tables_synced, tables_failed, task_count - tables_synced - tables_failed AS tables_skipped,
    tables_created, total_rows_copied
FROM (
    SELECT site_id, run_id, count(*) AS task_count,
        count(*) FILTER (status = 'success') AS tables_synced,
        count(*) FILTER (status = 'error') AS tables_failed,
        count(*) FILTER (status = 'success' AND created) AS tables_created,
        coalesce(sum(rows_copied) FILTER (status = 'success'), 0)::BIGINT AS total_rows_copied
    FROM task_results
    WHERE job = 'sync'
    GROUP BY ALL
)
