-- Knows the forms of query that the generated configuration holds.
WITH queries AS (
    SELECT site_id, table_name, runnable, lower(table_name) = 'bseg' AS is_lines,
        regexp_split_to_array(regexp_extract(upper(query_text), '(?s)SELECT\s+(.*?)\s+FROM', 1),
            '\s*,\s*') AS selected,
        regexp_extract(upper(query_text), 'FROM\s+(?:LEDGER\.)?(\S+)', 1) AS source_table,
        query_text LIKE '%WHERE%' AS by_client,
        list_filter(string_split(upper(key_list), ','), lambda name: name <> '') AS key_names
    FROM {{side_query_plan}}
),
layouts AS (
    SELECT site_id, table_name AS source_table, map(list(column_name), list(position)) AS places
    FROM side_columns
    GROUP BY ALL
),
planned AS (
    SELECT *, coalesce(runnable AND list_has_all(map_keys(places), selected)
        AND (NOT by_client OR map_contains(places, 'MANDT')), false) AS runs
    FROM queries LEFT JOIN layouts USING (site_id, source_table)
),
fetched AS (
    SELECT site_id, table_name, is_lines, cells[places['BUKRS']] AS bukrs,
        cells[places['BELNR']] AS belnr, cells[places['DMBTR']] AS amount,
        try_cast(regexp_extract(cells[places['GJAHR']], '^[+-]?[0-9]+$') AS INTEGER) AS gjahr,
        try_cast(regexp_extract(cells[places['BUZEI']], '^[+-]?[0-9]+$') AS INTEGER) AS buzei,
        CASE WHEN is_lines THEN [bukrs, belnr, gjahr::VARCHAR, buzei::VARCHAR]
            ELSE list_transform(key_names, lambda name: cells[places[name]]) END AS key_values
    FROM planned
    JOIN (SELECT site_id, table_name AS source_table, cells FROM side_rows)
        USING (site_id, source_table)
    WHERE runs AND (NOT by_client OR cells[places['MANDT']] <> ';')
),
checked AS (
    SELECT site_id, table_name, count(*) AS fetched_rows,
        bool_or(list_count(key_values) < len(key_values))
        OR count(*) FILTER (len(key_values) > 0)
            > count(DISTINCT list_transform(key_values, lambda v: trim(v, {{white_space}})))
        OR bool_or(is_lines AND amount IS NOT NULL AND try_cast(
            regexp_extract(amount, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
            AS DECIMAL(15, 2)) IS NULL) AS faulty
    FROM fetched
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN NOT runs THEN 'query_failed'
        WHEN faulty OR NOT list_has_all(selected, key_names) OR list_unique(selected) < len(selected)
            OR NOT regexp_full_match(trim(table_name), '[A-Za-z_][A-Za-z0-9_]{0,62}')
            OR is_lines AND (len(selected) <> 11 OR len(key_names) <> 4) THEN 'refused'
        END AS fault
    FROM planned LEFT JOIN checked USING (site_id, table_name)
),
outcomes AS (
    SELECT *, coalesce(fault, CASE WHEN count(fault) OVER (PARTITION BY site_id) > 0
        THEN 'withheld' ELSE 'success' END) AS status
    FROM judged
),
lines AS (
    SELECT site_id, bukrs, belnr, gjahr, buzei, f.is_lines AS delivered,
        g.site_id IS NULL AS is_new, CASE WHEN is_new THEN 'side' ELSE g._source END AS owner
    FROM (FROM fetched WHERE is_lines) f
    FULL JOIN {{green_lines}} g USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE site_id IN (SELECT site_id FROM outcomes WHERE is_lines AND status = 'success')
),
line_counts AS (
    SELECT site_id, true AS is_lines, count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (delivered AND NOT is_new AND owner <> 'core') AS updated,
        count(delivered) - inserted - updated AS skipped,
        count(*) FILTER (owner = 'side' AND (b.site_id IS NULL OR b._source <> 'core')) AS synced,
        count(*) FILTER (owner = 'side' OR b.site_id IS NOT NULL) AS published
    FROM lines FULL JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
    GROUP BY site_id
),
counted AS (
    SELECT *, CASE WHEN status = 'success' THEN coalesce(fetched_rows, 0) ELSE 0 END AS added,
        CASE WHEN len(key_names) > 0 THEN added ELSE 0 END AS copied
    FROM outcomes
)
SELECT site_id, table_name, status, coalesce(inserted, added) AS rows_inserted,
    coalesce(updated, 0) AS rows_updated, coalesce(skipped, 0) AS rows_skipped,
    coalesce(synced, copied) AS rows_synced, coalesce(published, copied) AS rows_published
FROM counted LEFT JOIN line_counts USING (site_id, is_lines)
