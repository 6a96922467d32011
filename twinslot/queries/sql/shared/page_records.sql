WITH listed AS (
    SELECT site_id, table_name, extract_id, page_offset,
        (generate_subscripts(records, 1) - 1)::INT AS row_index, unnest(records) AS record
    FROM {{parsed_pages}}
)
SELECT *,
    list_reverse(list_transform(json_keys(record), lambda name: lower(name))) AS names,
    list_reverse(json_extract_string(record, '$.*')) AS texts
FROM listed
