WITH payloads AS (
    SELECT *, CASE WHEN json_valid(keys_payload) THEN keys_payload END AS parsed,
        json_extract(parsed, '$[*]') || json_extract(parsed, '$.keys[*]') AS elements,
        coalesce(CASE
            WHEN parsed IS NULL THEN trim(keys_payload, {{white_space}})
            WHEN json_type(parsed) = 'VARCHAR' THEN trim(parsed ->> '$', {{white_space}})
            ELSE array_to_string(
                [e ->> '$' FOR e IN elements IF json_type(e) = 'VARCHAR' AND (e ->> '$') <> ''], ',')
        END, '') AS keys_csv
    FROM table_defs
),
pieces AS (
    SELECT *, list_filter(
        list_transform(string_split(keys_csv, ','), lambda name: lower(trim(name, {{white_space}}))),
        lambda name: name <> '') AS names
    FROM payloads
)
SELECT def_id, site_id, table_name, keys_csv, coalesce(array_to_string(names, ','), '') AS key_list,
    len(names)::INT AS key_count
FROM pieces
