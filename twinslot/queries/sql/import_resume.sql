WITH planned AS (FROM {{nightly_tables}}),
delivered AS (
    SELECT site_id, 'BKPF' AS table_name, [bukrs, belnr, gjahr::VARCHAR] AS row_key, days
    FROM {{dated_headers}}
    UNION ALL
    SELECT site_id, 'CSKS', [kokrs, kostl, datbi], NULL FROM {{read_json_pages}}
),
held AS (
    SELECT site_id, 'BKPF' AS table_name, [bukrs, belnr, gjahr::VARCHAR] AS row_key
    FROM {{blue_headers}}
    UNION ALL
    SELECT site_id, 'CSKS', [kokrs, kostl, datbi] FROM csks WHERE slot = 'blue'
),
counted AS (
    SELECT site_id, table_name, count(*) AS fetched, count(DISTINCT held.row_key) AS updated,
        count(DISTINCT delivered.row_key) - updated AS inserted
    FROM delivered
    JOIN planned USING (site_id, table_name)
    LEFT JOIN held USING (site_id, table_name, row_key)
    WHERE loads AND (NOT is_delta OR days[delta_column] >= '20260308')
    GROUP BY site_id, table_name
)
SELECT site_id, table_name, CASE WHEN loads THEN 'success' ELSE 'failed' END AS status,
    CASE WHEN is_delta THEN 'delta' ELSE 'full' END AS import_type,
    coalesce(fetched, 0) AS rows_fetched, coalesce(inserted, 0) AS rows_inserted,
    coalesce(updated, 0) AS rows_updated, coalesce(held_rows, 0) + rows_inserted AS rows_published
FROM planned
LEFT JOIN counted USING (site_id, table_name)
LEFT JOIN (SELECT site_id, table_name, count(*) AS held_rows FROM held GROUP BY ALL)
    USING (site_id, table_name)
