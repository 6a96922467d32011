WITH records AS (
    SELECT site_id, 'BKPF' AS table_name, extract_id, fault,
        [trim(bukrs, {{white_space}}), trim(belnr, {{white_space}}), gjahr::VARCHAR] AS key_texts
    FROM {{read_typed_pages}}
    UNION ALL
    SELECT site_id, 'CSKS', extract_id, fault,
        [trim(kokrs, {{white_space}}), trim(kostl, {{white_space}}), trim(datbi, {{white_space}})]
    FROM {{read_json_pages}}
),
counted AS (
    SELECT site_id, table_name, extract_id, count(*) AS fetched, count(fault) AS faulty,
        count(*) FILTER (fault IS NULL AND member_no = 2) AS repeated
    FROM (
        SELECT *, row_number() OVER (PARTITION BY site_id, table_name, extract_id, fault, key_texts)
            AS member_no
        FROM records
    )
    GROUP BY ALL
),
unread AS (
    SELECT site_id, table_name, extract_id, count(*) FILTER (records IS NULL) AS unreadable_pages
    FROM {{parsed_pages}}
    GROUP BY ALL
)
SELECT site_id, table_name, extract_id, coalesce(fetched, 0) AS rows_fetched,
    coalesce(faulty, 0) AS bad_rows, unreadable_pages, coalesce(repeated, 0) AS duplicate_groups,
    CASE
        WHEN unreadable_pages > 0 THEN 'unreadable'
        WHEN outcome <> 'complete' THEN 'incomplete'
        WHEN faulty > 0 THEN 'bad_rows'
        WHEN repeated > 0 THEN 'duplicates'
        ELSE 'ok'
    END AS verdict
FROM {{page_chain_audit}}
JOIN unread USING (site_id, table_name, extract_id)
LEFT JOIN counted USING (site_id, table_name, extract_id)
