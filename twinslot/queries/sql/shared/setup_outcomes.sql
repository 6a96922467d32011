WITH fingerprints AS (FROM {{structure_fingerprints}}),
fetches AS (
    SELECT site_id, upper(table_name) AS source_name,
        last(def_id ORDER BY fetched_at, def_id) AS def_id,
        first(def_id ORDER BY fetched_at, def_id) FILTER (fingerprint_api IS NOT NULL) AS first_id
    FROM table_defs d LEFT JOIN fingerprints USING (def_id, site_id, table_name)
    GROUP BY 1, 2
),
compared AS (
    SELECT c.site_id, c.table_name, primary_key, f.def_id, unnest(['blue', 'green']) AS target_slot,
        coalesce(accepted.fingerprint_api <> latest.fingerprint_api, false) AS api_changed,
        coalesce(accepted.fingerprint_local <> latest.fingerprint_local, false) AS local_changed
    FROM table_config c
    LEFT JOIN fetches f ON f.site_id = c.site_id AND f.source_name = upper(c.table_name)
    LEFT JOIN fingerprints latest ON latest.def_id = f.def_id
    LEFT JOIN fingerprints accepted
        ON accepted.def_id = CASE WHEN setup_status <> 'pending' THEN f.first_id END
    WHERE enabled
),
located AS (
    SELECT *, (site_id, lower(table_name), target_slot) IN (
        SELECT (site_id, table_name, table_schema) FROM column_catalog) AS is_held
    FROM compared
    LEFT JOIN (SELECT def_id, max(ordinal) AS width FROM {{parse_table_definitions}} GROUP BY 1)
        USING (def_id)
)
SELECT *,
    CASE
        WHEN width IS NULL THEN 'error'
        WHEN api_changed OR local_changed THEN 'blocked'
        WHEN NOT is_held AND def_id IN (SELECT def_id FROM {{check_column_definitions}}) THEN 'error'
        ELSE 'ready'
    END AS outcome
FROM located
