SELECT * FROM {{blue_lines}} ANTI JOIN {{latest_core_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT site_id, bukrs, belnr, gjahr, buzei, i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr, i.sgtxt,
    CASE WHEN b.site_id IS NULL THEN 'core' ELSE b._source END, TIMESTAMP '2026-03-15 02:00:00'
FROM {{latest_core_lines}} i LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
