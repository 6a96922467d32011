SELECT site_id, bukrs, belnr, gjahr, buzei, i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr, i.sgtxt,
    CASE
        WHEN b.site_id IS NULL THEN 'insert'
        WHEN coalesce(b._source, 'core') = 'core' THEN 'skipped'
        WHEN (i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr, i.sgtxt) IS NOT DISTINCT FROM
            (b.hkont, b.kostl, b.prctr, b.posid, b.shkzg, b.dmbtr, b.sgtxt) THEN 'unchanged'
        ELSE 'update'
    END AS action
FROM {{latest_side_lines}} i LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
