SELECT site_id, table_name, CASE WHEN blue_rows > 0 THEN 'success' ELSE 'skipped' END AS status,
    blue_rows > 0 AND green_rows = 0 AS created, green_rows AS rows_before, blue_rows AS rows_copied,
    CASE WHEN blue_rows > 0 THEN blue_rows ELSE green_rows END AS rows_after
FROM {{slot_counts}}
