WITH latest AS (
    FROM {{status_reports}} JOIN {{normalize_report_times}} USING (poll_id, site_id) WHERE is_latest
),
counted AS (
    SELECT c.site_id, count(*) FILTER (enabled) AS tables_enabled,
        count(*) FILTER (enabled AND e.status IS DISTINCT FROM 'OK') AS tables_missing,
        count(*) FILTER (enabled AND setup_status IN ('pending', 'blocked')) AS tables_unready
    FROM table_config c
    LEFT JOIN {{parse_status_reports}} e
        ON e.site_id = c.site_id AND e.table_name = upper(c.table_name) AND e.is_latest
    GROUP BY c.site_id
)
SELECT site_id, poll_id, tables_enabled, tables_missing, tables_unready,
    CASE
        WHEN poll_id IS NULL THEN 'no_report'
        WHEN finish = '' THEN 'unfinished'
        WHEN finish_valid AND finish_utc <= '2026-03-09T01:30:00' THEN 'stale'
        WHEN tables_missing > 0 THEN 'missing_tables'
        WHEN tables_unready > 0 THEN 'not_ready'
        ELSE 'go'
    END AS verdict
FROM counted LEFT JOIN latest USING (site_id)
