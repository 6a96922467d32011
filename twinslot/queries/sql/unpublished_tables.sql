SELECT site_id, table_name, 'blue.' || lower(table_name) AS qualified_name,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position, column_name)
        FILTER (column_name NOT IN ('_source', '_imported_at')), '*') AS view_columns
FROM column_catalog
ANTI JOIN (FROM column_catalog WHERE table_schema = 'public') USING (site_id, table_name)
WHERE table_schema = 'blue'
GROUP BY site_id, table_name
