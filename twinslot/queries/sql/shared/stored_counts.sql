SELECT site_id, slot, table_name, count(*) AS row_count
FROM (
    SELECT site_id, slot, 'bkpf' AS table_name FROM bkpf
    UNION ALL SELECT site_id, slot, 'bseg' FROM bseg
    UNION ALL SELECT site_id, slot, 'csks' FROM csks
    UNION ALL SELECT site_id, slot, 'cepc' FROM cepc
    UNION ALL SELECT site_id, slot, 'prps' FROM prps
)
WHERE slot IN ('blue', 'green')
GROUP BY ALL
