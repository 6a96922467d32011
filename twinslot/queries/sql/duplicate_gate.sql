WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei) AS member_no
    FROM {{feed_with_key_texts}}
)
SELECT site_id, extract_id, count(*) AS rows_fetched,
    count(*) FILTER (bukrs IS NULL OR belnr IS NULL OR gjahr IS NULL OR buzei IS NULL)
        AS null_key_rows,
    count(*) FILTER (member_no = 2) AS duplicate_groups,
    count(*) FILTER (member_no > 1) AS surplus_rows,
    CASE WHEN duplicate_groups > 0 THEN 'duplicates' WHEN null_key_rows > 0 THEN 'null_keys'
        ELSE 'ok' END AS verdict
FROM numbered
GROUP BY site_id, extract_id
