SELECT site_id, table_name,
    trim(rtrim(trim(side_query, {{white_space}}), ';'), {{white_space}}) AS query_text,
    query_text <> '' AS runnable,
    coalesce(array_to_string(list_filter(
        list_transform(string_split(primary_key, ','), lambda name: lower(trim(name, {{white_space}}))),
        lambda name: name <> ''), ','), '') AS key_list,
    CASE WHEN key_list = '' THEN 'append' ELSE 'upsert' END AS load_mode
FROM table_config
WHERE enabled AND side_query <> ''
