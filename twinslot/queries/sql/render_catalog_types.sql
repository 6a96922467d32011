SELECT site_id, table_schema, table_name, column_name,
    CASE upper(data_type)
        WHEN 'CHARACTER VARYING'
            THEN concat('VARCHAR', '(' || nullif(character_maximum_length, 0) || ')')
        WHEN 'CHARACTER' THEN concat('BPCHAR', '(' || nullif(character_maximum_length, 0) || ')')
        WHEN 'NUMERIC'
            THEN concat('NUMERIC', '(' || numeric_precision || concat(',' || numeric_scale, ')'))
        WHEN 'TIMESTAMP WITHOUT TIME ZONE' THEN 'TIMESTAMP'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMPTZ'
        ELSE upper(data_type)
    END AS type_name
FROM column_catalog
