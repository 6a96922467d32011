WITH compared AS (
    SELECT def_id, site_id, table_name, lag(def_id) OVER fetches AS previous_def_id,
        coalesce(fingerprint_api, '') AS new_api, coalesce(fingerprint_local, '') AS new_local,
        coalesce(lag(fingerprint_api) OVER fetches, '') AS old_api,
        coalesce(lag(fingerprint_local) OVER fetches, '') AS old_local,
        (site_id, lower(table_name)) IN (
            SELECT (site_id, table_name) FROM column_catalog WHERE table_schema = 'blue') AS is_held
    FROM table_defs LEFT JOIN {{structure_fingerprints}} USING (def_id, site_id, table_name)
    WINDOW fetches AS (PARTITION BY site_id, table_name ORDER BY fetched_at, def_id)
)
SELECT def_id, site_id, table_name, previous_def_id,
    is_held AND old_api <> '' AND new_api <> '' AND old_api <> new_api AS api_changed,
    is_held AND old_local <> '' AND new_local <> '' AND old_local <> new_local AS local_changed,
    old_api || old_local <> '' AND (old_api <> new_api OR old_local <> new_local) AS setup_changed
FROM compared
