SELECT site_id, slot, table_name, max(_imported_at) AS last_imported_at, count(*) AS row_count,
    count(*) FILTER (_imported_at IS NULL) AS unstamped_rows
FROM (
    SELECT site_id, slot, 'bkpf' AS table_name, _imported_at FROM bkpf
    UNION ALL SELECT site_id, slot, 'bseg', _imported_at FROM bseg
    UNION ALL SELECT site_id, slot, 'csks', _imported_at FROM csks
    UNION ALL SELECT site_id, slot, 'cepc', _imported_at FROM cepc
)
GROUP BY ALL
