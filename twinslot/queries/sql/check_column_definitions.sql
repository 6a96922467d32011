SELECT def_id, ordinal, site_id, table_name, column_name, type_target,
    CASE
        WHEN NOT regexp_full_match(trim(table_name, {{white_space}}), '[A-Za-z_]\w{0,62}')
            THEN 'bad_table_name'
        WHEN NOT regexp_full_match(column_name, '[A-Za-z_]\w{0,62}') THEN 'bad_name'
        WHEN ordinal > min(ordinal) OVER (PARTITION BY def_id, column_name) THEN 'repeated_name'
        WHEN NOT regexp_full_match(type_target,
            'TEXT|BOOLEAN|BYTEA|UUID|JSON|JSONB|INTERVAL|SMALLINT|INTEGER|INT|BIGINT|FLOAT8'
            || '|DOUBLE PRECISION|TIMESTAMP|TIME|(VAR)?CHAR(\(\s*\d+\s*\))?'
            || '|NUMERIC(\(\s*\d+\s*(,\s*\d+\s*)?\))?') THEN 'bad_type'
    END AS fault
FROM {{typed_columns}}
QUALIFY fault IS NOT NULL
