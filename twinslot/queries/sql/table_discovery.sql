WITH names AS (
    SELECT site_id, table_name, true AS offered, false AS requested
    FROM {{parse_status_reports}}
    WHERE is_latest
    UNION ALL
    SELECT site_id, unnest(['ZINV_HEAD', 'ZINV_LINE', 'ZTAX_RATE', 'ZNONE']), false, true
    FROM {{status_reports}}
),
states AS (
    SELECT site_id, table_name,
        CASE
            WHEN NOT bool_or(offered) THEN 'not_offered'
            WHEN (site_id, table_name) IN (SELECT (site_id, upper(table_name)) FROM table_config)
                THEN 'known'
            WHEN bool_or(requested) THEN 'added'
            ELSE 'not_added'
        END AS state
    FROM names
    GROUP BY site_id, table_name
)
SELECT *, count(*) FILTER (state <> 'not_offered') OVER site AS tables_available,
    count(*) FILTER (state IN ('added', 'not_added')) OVER site AS tables_new,
    count(*) FILTER (state = 'added') OVER site AS tables_added
FROM states
WINDOW site AS (PARTITION BY site_id)
