WITH created AS (FROM {{setup_outcomes}} WHERE outcome = 'ready' AND NOT is_held),
sized AS (
    SELECT def_id, ordinal, lower(column_name) AS column_name, type_target,
        [digits::DOUBLE FOR digits IN regexp_extract_all(type_target, '\d+')] || [0, 0] AS sizes
    FROM {{typed_columns}}
)
SELECT c.site_id, c.table_name, target_slot, ordinal, column_name,
    CASE
        WHEN type_target IN ('SMALLINT', 'BIGINT', 'BOOLEAN') THEN lower(type_target)
        WHEN type_target IN ('INTEGER', 'INT') THEN 'int'
        WHEN type_target IN ('DOUBLE PRECISION', 'FLOAT8') THEN 'double'
        WHEN type_target = 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN type_target = 'BYTEA' THEN 'binary'
        WHEN type_target NOT LIKE 'NUMERIC%' THEN 'string'
        WHEN sizes[1] BETWEEN 1 AND 38 AND sizes[2] <= sizes[1]
            THEN printf('decimal(%d,%d)', sizes[1]::INT, sizes[2]::INT)
        ELSE 'decimal(38,18)'
    END AS column_type,
    list_contains([
        lower(trim(name, {{white_space}}))
        FOR name IN string_split(coalesce(nullif(primary_key, ''), keys_csv), ',')
    ], column_name) AS is_key
FROM created c JOIN sized USING (def_id) JOIN {{parse_key_payloads}} USING (def_id)
UNION ALL
SELECT site_id, table_name, target_slot, width + unnest([1, 2]),
    unnest(['_source', '_imported_at']), unnest(['string', 'timestamp_ntz']), false
FROM created
