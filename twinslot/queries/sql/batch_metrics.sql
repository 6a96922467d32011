SELECT result_id, site_id, table_name, batch_count, (total * 0.001)::DECIMAL(20, 3) AS total_seconds,
    (sign(total) * ((2 * abs(total) + batch_count) // greatest(2 * batch_count, 1)) * 0.001)
        ::DECIMAL(20, 3) AS mean_seconds,
    CASE
        WHEN total < 1000 THEN printf('%dms', total)
        WHEN total < 60000 THEN round(total * 0.001, 1) || 's'
        WHEN total < 3600000 THEN printf('%dm%ds', total // 60000, total % 60000 // 1000)
        ELSE printf('%dh%dm', total // 3600000, total % 3600000 // 60000)
    END AS duration_text
FROM (
    SELECT *, coalesce(list_count(batch_ms), 0)::INT AS batch_count,
        coalesce(list_sum(batch_ms), 0)::BIGINT AS total
    FROM task_results
    WHERE job IN ('import', 'correction', 'side_import')
)
