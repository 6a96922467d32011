WITH RECURSIVE landed AS (
    SELECT site_id, table_name, extract_id, page_offset, len(records) AS n,
        CASE
            WHEN NOT is_envelope THEN page_size
            WHEN json_type(body, '$.data.top') LIKE '%BIGINT' THEN (body ->> '$.data.top')::HUGEINT
            ELSE 99
        END AS top,
        CASE WHEN json_type(body, '$.data.count') LIKE '%BIGINT'
            THEN (body ->> '$.data.count')::HUGEINT ELSE 0 END AS announced,
        n > 0 AND n >= top AND (NOT is_envelope OR page_offset + n < announced) AS leads_on
    FROM {{parsed_pages}}
),
walk AS (
    SELECT site_id, table_name, extract_id, 0::BIGINT AS page_offset, count(*) AS pages_landed
    FROM landed
    GROUP BY site_id, table_name, extract_id
    UNION ALL
    SELECT site_id, table_name, extract_id, page_offset + n, pages_landed
    FROM walk JOIN landed USING (site_id, table_name, extract_id, page_offset)
    WHERE leads_on
)
SELECT site_id, table_name, extract_id,
    arg_max(
        CASE WHEN l.site_id IS NULL THEN 'gap' WHEN n IS NULL THEN 'unreadable' ELSE 'complete' END,
        page_offset) AS outcome,
    max(page_offset) AS stop_offset, count(n) AS pages_read,
    coalesce(sum(n), 0)::BIGINT AS rows_read, pages_landed
FROM walk LEFT JOIN landed l USING (site_id, table_name, extract_id, page_offset)
GROUP BY site_id, table_name, extract_id, pages_landed
