SELECT site_id, table_name, page_offset // 99 + 1 AS page_no, page_offset, 99 AS page_limit,
    least(99, row_count - page_offset)::INT AS rows_expected
FROM (
    SELECT site_id, table_name, row_count, unnest(range(0, row_count, 99)) AS page_offset
    FROM {{parse_status_reports}}
    WHERE is_latest AND status = 'OK'
)
