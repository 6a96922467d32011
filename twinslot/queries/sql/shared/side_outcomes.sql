SELECT site_id,
    CASE
        WHEN NOT bool_or(enabled AND upper(table_name) = 'BSEG' AND coalesce(side_query, '') <> '')
            THEN 'unknown_table'
        WHEN site_id IN (
            SELECT site_id FROM {{feed_with_key_texts}}
            WHERE origin = 'side'
            GROUP BY site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei
            HAVING count(*) > 1
                OR bool_or(bukrs IS NULL OR belnr IS NULL OR gjahr IS NULL OR buzei IS NULL)
        ) THEN 'failed'
        ELSE 'success'
    END AS outcome
FROM table_config
GROUP BY site_id
