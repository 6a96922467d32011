SELECT row_id, site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei,
    count(*) OVER same_key AS group_size, row_number() OVER (same_key ORDER BY row_id) AS member_no,
    dmbtr, sgtxt
FROM {{feed_with_key_texts}}
WINDOW same_key AS (PARTITION BY site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei)
QUALIFY group_size > 1
