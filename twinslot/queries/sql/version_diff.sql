SELECT site_id, bukrs, belnr, gjahr, buzei,
    CASE WHEN g.site_id IS NULL THEN 'added' WHEN b.site_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        CASE WHEN g.hkont IS DISTINCT FROM b.hkont THEN 'hkont' END,
        CASE WHEN g.kostl IS DISTINCT FROM b.kostl THEN 'kostl' END,
        CASE WHEN g.prctr IS DISTINCT FROM b.prctr THEN 'prctr' END,
        CASE WHEN g.posid IS DISTINCT FROM b.posid THEN 'posid' END,
        CASE WHEN g.shkzg IS DISTINCT FROM b.shkzg THEN 'shkzg' END,
        CASE WHEN g.dmbtr IS DISTINCT FROM b.dmbtr THEN 'dmbtr' END,
        CASE WHEN g.sgtxt IS DISTINCT FROM b.sgtxt THEN 'sgtxt' END,
        CASE WHEN g._source IS DISTINCT FROM b._source THEN '_source' END
    ) END AS changed_columns,
    g.dmbtr AS old_amount, b.dmbtr AS new_amount
FROM {{green_lines}} g FULL JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
WHERE changed_columns IS DISTINCT FROM ''
