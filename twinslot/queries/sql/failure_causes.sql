WITH failed AS (
    SELECT *, split_part(trim(lower(error_text), {{white_space}}), chr(10), 1) AS first_line,
        coalesce(
            nullif(trim(split_part(first_line, ' on ', 1), {{white_space}}), ''),
            CASE WHEN status IS NULL THEN 'killed' WHEN status = 'blocked' THEN status END,
            'unknown'
        ) AS cause
    FROM task_results
    WHERE coalesce(status, '') NOT IN ('success', 'skipped')
)
SELECT site_id, job, cause,
    regexp_matches(cause, 'timeout|timed out|link lost|connection|http (429|50[0234])') AS retryable,
    count(*) AS failed_tasks, count(DISTINCT run_id) AS runs_affected,
    count(DISTINCT lower(table_name)) AS tables_affected, max(started_at) AS last_started_at
FROM failed
GROUP BY site_id, job, cause
