SELECT site_id, table_name,
    row_number() OVER (PARTITION BY site_id ORDER BY source_type DESC, table_name)::INT AS position,
    enabled, source_type, coalesce(nullif(delta, ''), '-') AS delta_label, setup_status,
    CASE WHEN regexp_full_match(bare_name, '[A-Za-z0-9_]{1,63}') THEN upper(bare_name) END
        AS checked_name,
    lower(coalesce(legacy_enable, 'true')) IN ('true', '1', 'yes', 'oui') AS legacy_on
FROM (
    SELECT *, CASE WHEN side_query <> '' THEN 'side' ELSE 'core' END AS source_type,
        trim(table_name, {{white_space}}) AS bare_name
    FROM table_config
)
