WITH attempts AS (
    SELECT *, 1 + count(*) FILTER (starts_import) OVER (
        PARTITION BY site_id ORDER BY polled_at, poll_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS import_no
    FROM status_polls LEFT JOIN {{fresh_report_triggers}} USING (poll_id, site_id)
)
SELECT site_id, import_no, last(poll_id ORDER BY polled_at, poll_id) AS poll_id,
    count(*) AS attempts, count(*) - count(decision) AS failed_attempts,
    (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) // 1000000 AS waited_seconds
FROM attempts
GROUP BY site_id, import_no
HAVING bool_or(starts_import)
