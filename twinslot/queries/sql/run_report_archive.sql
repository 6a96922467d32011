WITH tasks AS (FROM task_results WHERE job IN ('import', 'correction')),
runs AS (
    SELECT site_id, run_id, count(*) FILTER (coalesce(rows_fetched, 0) = 0) AS tables_skipped,
        count(*) FILTER (rows_fetched <> 0) AS total_tables,
        coalesce(sum(rows_fetched), 0)::BIGINT AS total_fetched,
        coalesce(sum(rows_inserted), 0)::BIGINT AS total_inserted,
        coalesce(sum(rows_updated), 0)::BIGINT AS total_updated,
        min(started_at) AS run_start,
        (epoch_us(max(finished_at)) - epoch_us(min(started_at))) // 1000000 AS taken
    FROM tasks
    GROUP BY ALL
)
SELECT result_id, site_id, run_id, table_name, coalesce(rows_fetched, 0) AS rows_fetched,
    coalesce(import_type, 'full') AS import_type,
    coalesce(left(nullif(fingerprint, ''), 16) || '...', '') AS fingerprint_prefix,
    tables_skipped, total_tables, total_fetched, total_inserted, total_updated,
    replace(strftime(run_start, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS start_time,
    CASE
        WHEN taken < 60 THEN printf('%ds', greatest(taken, 0))
        WHEN taken < 3600 THEN printf('%dm %ds', taken // 60, taken % 60)
        WHEN taken >= 3600 THEN printf('%dh %dm', taken // 3600, taken % 3600 // 60)
    END AS duration
FROM tasks JOIN runs USING (site_id, run_id)
