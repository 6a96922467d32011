SELECT * FROM {{blue_lines}} ANTI JOIN {{latest_core_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT b.* REPLACE (i.shkzg AS shkzg, i.dmbtr AS dmbtr,
    TIMESTAMP '2026-03-15 02:00:00' AS _imported_at)
FROM {{blue_lines}} b JOIN {{latest_core_lines}} i USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT site_id, bukrs, belnr, gjahr, buzei, hkont, kostl, prctr, posid, shkzg, dmbtr, sgtxt,
    'core', TIMESTAMP '2026-03-15 02:00:00'
FROM {{latest_core_lines}} ANTI JOIN {{blue_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
