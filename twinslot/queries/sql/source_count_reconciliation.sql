SELECT e.site_id, e.table_name, row_count AS source_rows, coalesce(blue_rows, 0) AS stored_rows,
    stored_rows - source_rows AS difference,
    CASE
        WHEN status IS DISTINCT FROM 'OK' OR source_rows IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'equal'
        WHEN difference < 0 THEN 'short'
        ELSE 'surplus'
    END AS verdict
FROM {{parse_status_reports}} e
LEFT JOIN {{slot_counts}} c ON c.site_id = e.site_id AND upper(c.table_name) = e.table_name
WHERE is_latest AND e.table_name IN ('BKPF', 'BSEG', 'CSKS', 'CEPC', 'PRPS')
