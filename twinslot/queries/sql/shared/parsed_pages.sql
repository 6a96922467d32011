WITH landed AS (
    SELECT DISTINCT site_id, table_name, extract_id, page_offset, page_size,
        CASE WHEN json_valid(body) THEN body END AS body
    FROM api_pages
    WHERE body_format = 'json'
)
SELECT *, coalesce(json_type(body, '$.data') = 'OBJECT', false) AS is_envelope,
    CASE
        WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        WHEN json_type(body, '$.data.row') = 'ARRAY' THEN json_extract(body, '$.data.row[*]')
        WHEN len(json_keys(body, '$.data.row')) > 0 THEN [json_extract(body, '$.data.row')]
        WHEN is_envelope THEN []
    END AS records
FROM landed
