WITH entries AS (
    SELECT poll_id, site_id, is_latest, unnest(listed) AS entry,
        generate_subscripts(listed, 1) AS entry_no
    FROM (SELECT *, json_extract(body, '$.status[*]') AS listed FROM {{status_reports}})
)
SELECT poll_id, upper(entry ->> '$.name') AS table_name, site_id,
    CASE WHEN NOT json_exists(entry, '$.status') THEN 'UNKNOWN'
        WHEN json_type(entry, '$.status') = 'VARCHAR' THEN entry ->> '$.status' END AS status,
    CASE WHEN NOT json_exists(entry, '$.mode') THEN 'UNKNOWN'
        WHEN json_type(entry, '$.mode') = 'VARCHAR' THEN entry ->> '$.mode' END AS mode,
    CASE WHEN NOT json_exists(entry, '$.count') THEN 0
        WHEN json_type(entry, '$.count') LIKE '%BIGINT'
        THEN try_cast(entry ->> '$.count' AS BIGINT) END AS row_count,
    CASE WHEN NOT json_exists(entry, '$.row_size') THEN 0
        WHEN json_type(entry, '$.row_size') LIKE '%BIGINT'
        THEN try_cast(entry ->> '$.row_size' AS BIGINT) END AS row_size,
    CASE WHEN json_type(entry, '$.finish') = 'VARCHAR' THEN entry ->> '$.finish' END AS table_finish,
    is_latest
FROM entries
WHERE json_type(entry, '$.name') = 'VARCHAR' AND table_name <> ''
QUALIFY row_number() OVER (PARTITION BY poll_id, table_name ORDER BY entry_no DESC) = 1
