WITH replayed AS (
    SELECT *, max(finish_utc) FILTER (finish_valid) OVER (
        PARTITION BY site_id ORDER BY polled_at, poll_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_finish
    FROM {{status_reports}} JOIN {{normalize_report_times}} USING (poll_id, site_id)
)
SELECT poll_id, site_id,
    CASE
        WHEN finish = '' THEN 'running'
        WHEN NOT finish_valid THEN 'invalid'
        WHEN stored_finish IS NULL THEN 'first'
        WHEN finish_utc > stored_finish THEN 'newer'
        WHEN finish_utc = stored_finish THEN 'same'
        ELSE 'older'
    END AS decision,
    stored_finish, decision IN ('invalid', 'first', 'newer') AS starts_import
FROM replayed
