SELECT site_id, bukrs, belnr, gjahr::VARCHAR AS gjahr, buzei::VARCHAR AS buzei,
    hkont, kostl, prctr, posid, shkzg, dmbtr::VARCHAR AS dmbtr, sgtxt,
    'side' AS _source, TIMESTAMP '2026-03-15 04:00:00' AS _imported_at
FROM {{latest_side_lines}}
