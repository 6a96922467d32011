SELECT site_id, bukrs, belnr, gjahr, buzei, hkont, kostl, prctr, posid, shkzg, dmbtr, sgtxt,
    row_id, extract_id, origin, extracted_at, count(DISTINCT row_id) OVER same_key AS versions
FROM {{keyed_feed}}
WINDOW same_key AS (PARTITION BY site_id, bukrs, belnr, gjahr, buzei)
QUALIFY row_number() OVER (same_key ORDER BY extracted_at DESC, row_id DESC) = 1
