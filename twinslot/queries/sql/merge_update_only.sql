SELECT * FROM {{blue_lines}} ANTI JOIN {{latest_core_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT b.* REPLACE (i.kostl AS kostl, i.prctr AS prctr, i.posid AS posid,
    TIMESTAMP '2026-03-15 02:00:00' AS _imported_at)
FROM {{blue_lines}} b JOIN {{latest_core_lines}} i USING (site_id, bukrs, belnr, gjahr, buzei)
