SELECT site_id, table_name, table_name = 'BKPF' AND delta <> '' AS is_delta,
    lower(trim(delta, {{white_space}})) AS delta_column,
    unsound OR (unsound IS NOT NULL AND is_delta AND delta_column NOT IN ('cpudt', 'aedat', 'budat'))
        AS refused,
    count(*) FILTER (refused) OVER (PARTITION BY site_id) = 0 AS loads
FROM table_config
JOIN {{import_gate}} USING (site_id)
LEFT JOIN (
    SELECT site_id, table_name, bool_or(verdict <> 'ok') AS unsound
    FROM {{validate_extracts}}
    GROUP BY ALL
) USING (site_id, table_name)
WHERE verdict = 'go' AND enabled AND table_name IN ('BKPF', 'CSKS')
