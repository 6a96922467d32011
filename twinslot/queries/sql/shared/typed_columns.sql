SELECT * FROM {{parse_table_definitions}} JOIN {{map_column_types}} USING (type_original)
