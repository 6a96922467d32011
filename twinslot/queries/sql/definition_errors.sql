SELECT def_id, site_id, table_name,
    CASE WHEN trim(definition, {{white_space}}) <> '' THEN 'no_columns' ELSE 'no_definition' END
        AS error
FROM table_defs ANTI JOIN {{parse_table_definitions}} USING (def_id)
