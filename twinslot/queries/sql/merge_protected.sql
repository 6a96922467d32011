WITH base AS (FROM {{blue_lines}}),
written AS (
    SELECT site_id, bukrs, belnr, gjahr, buzei,
        i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr, i.sgtxt,
        coalesce(b._source, 'side'), TIMESTAMP '2026-03-15 04:00:00'
    FROM {{latest_side_lines}} i LEFT JOIN base b USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE b.site_id IS NULL OR b._source <> 'core'
)
SELECT * FROM base ANTI JOIN written USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT * FROM written
