SELECT site_id, table_name,
    coalesce(max(row_count) FILTER (slot = 'blue'), 0) AS blue_rows,
    coalesce(max(row_count) FILTER (slot = 'green'), 0) AS green_rows
FROM {{stored_counts}}
GROUP BY ALL
