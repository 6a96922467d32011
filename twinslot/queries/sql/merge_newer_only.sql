WITH written AS (
    SELECT site_id, bukrs, belnr, gjahr, buzei,
        i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr, i.sgtxt,
        CASE WHEN b.site_id IS NULL THEN 'core' ELSE b._source END, i.extracted_at
    FROM {{latest_core_lines}} i LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE b._imported_at IS NULL OR b._imported_at <= i.extracted_at
)
SELECT * FROM {{blue_lines}} ANTI JOIN written USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT * FROM written
