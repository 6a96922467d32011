SELECT site_id, run_id, count(*) AS tables_processed,
    count(*) FILTER (status = 'success') AS tables_success,
    coalesce(sum(rows_fetched), 0)::BIGINT AS total_fetched,
    coalesce(sum(rows_inserted), 0)::BIGINT AS total_inserted,
    coalesce(sum(rows_updated), 0)::BIGINT AS total_updated,
    coalesce(sum(rows_skipped), 0)::BIGINT AS total_skipped
FROM task_results
WHERE job IN ('import', 'correction', 'side_import')
GROUP BY ALL
