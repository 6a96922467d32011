SELECT * FROM {{green_lines}}
UNION ALL
SELECT site_id, bukrs, belnr, gjahr, buzei, hkont, kostl, prctr, posid, shkzg, dmbtr, sgtxt,
    'side', TIMESTAMP '2026-03-15 04:00:00'
FROM (SELECT DISTINCT * FROM bseg_feed WHERE origin = 'side')
