WITH accepted AS (FROM {{accepted_centre_extracts}})
SELECT * EXCLUDE (slot) FROM csks ANTI JOIN accepted USING (site_id) WHERE slot = 'blue'
UNION ALL
SELECT site_id, kokrs, kostl, datbi, datab, bukrs, prctr, ktext,
    'core', TIMESTAMP '2026-03-15 02:00:00'
FROM {{read_json_pages}} SEMI JOIN accepted USING (site_id, extract_id)
