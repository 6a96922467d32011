WITH latest AS (
    SELECT def_id FROM table_defs
    QUALIFY row_number() OVER (
        PARTITION BY site_id, lower(table_name) ORDER BY fetched_at DESC, def_id DESC) = 1
),
fetched AS (
    SELECT site_id, lower(table_name) AS table_name, column_name,
        arg_max(type_target, ordinal) AS new_type
    FROM {{typed_columns}} JOIN latest USING (def_id)
    GROUP BY 1, 2, 3
),
held AS (
    SELECT site_id, table_name, upper(column_name) AS column_name,
        last(type_name ORDER BY ordinal_position, c.column_name) AS old_type
    FROM column_catalog c
    JOIN {{render_catalog_types}} USING (site_id, table_schema, table_name, column_name)
    WHERE table_schema = 'blue' AND c.column_name NOT IN ('_source', '_imported_at')
    GROUP BY 1, 2, 3
),
paired AS (
    SELECT *, [
        regexp_replace(
            regexp_replace(regexp_replace(name, '[\t-\r\x{85}\pZ]', '', 'g'), '\bBPCHAR\b', 'CHAR'),
            '^INT$', 'INTEGER')
        FOR name IN [old_type, new_type]] AS plain
    FROM held FULL JOIN fetched USING (site_id, table_name, column_name)
    WINDOW same_table AS (PARTITION BY site_id, table_name)
    QUALIFY count(old_type) OVER same_table > 0 AND count(new_type) OVER same_table > 0
)
SELECT site_id, table_name, column_name,
    CASE WHEN old_type IS NULL THEN '+' WHEN new_type IS NULL THEN '-' ELSE '~' END AS change,
    old_type, new_type
FROM paired
WHERE plain[1] IS DISTINCT FROM plain[2]
