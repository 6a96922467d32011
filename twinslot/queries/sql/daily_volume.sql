SELECT site_id, table_name,
    row_number() OVER (PARTITION BY site_id, table_name ORDER BY load_day DESC NULLS FIRST)::INT
        AS day_rank,
    load_day, count(*) AS row_count
FROM (
    SELECT site_id, 'bkpf' AS table_name, _imported_at::DATE AS load_day FROM {{blue_headers}}
    UNION ALL
    SELECT site_id, 'bseg', _imported_at::DATE FROM {{blue_lines}}
)
GROUP BY site_id, table_name, load_day
QUALIFY day_rank <= 30
