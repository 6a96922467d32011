WITH sources AS (
    SELECT site_id, table_name AS view_name, lower(min(view_source)) AS source
    FROM column_catalog
    WHERE table_schema = 'public'
    GROUP BY ALL
),
judged AS (
    SELECT site_id, view_name,
        CASE WHEN contains(source, '.') THEN split_part(source, '.', 1) END AS source_slot,
        substr(source, strpos(source, '.') + 1) AS source_table,
        CASE
            WHEN lower(view_name) = 'spend_by_profit_centre' THEN 'ignored'
            WHEN lower(view_name) <> 'current_cost_centres' AND NOT EXISTS (
                FROM column_catalog c
                WHERE c.site_id = s.site_id AND c.table_schema = 'blue'
                    AND lower(c.table_name) = lower(s.view_name)
            ) THEN 'unmanaged'
            WHEN starts_with(source, 'blue.') THEN 'ok'
            ELSE 'wrong'
        END AS verdict
    FROM sources s
)
SELECT *, bool_and(verdict <> 'wrong') OVER (PARTITION BY site_id) AS site_verified FROM judged
