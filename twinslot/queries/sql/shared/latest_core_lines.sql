SELECT * FROM {{keyed_feed}}
WHERE origin = 'core'
QUALIFY row_number() OVER (
    PARTITION BY site_id, bukrs, belnr, gjahr, buzei ORDER BY extracted_at DESC, row_id DESC) = 1
