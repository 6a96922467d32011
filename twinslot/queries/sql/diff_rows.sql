WITH cells AS (
    SELECT site_id, bukrs, belnr, gjahr, buzei,
        unnest(['hkont', 'kostl', 'prctr', 'posid', 'shkzg', 'dmbtr', 'sgtxt']) AS column_name,
        unnest([b.hkont, b.kostl, b.prctr, b.posid, b.shkzg, b.dmbtr::VARCHAR, b.sgtxt])
            AS old_value,
        unnest([i.hkont, i.kostl, i.prctr, i.posid, i.shkzg, i.dmbtr::VARCHAR, i.sgtxt])
            AS new_value
    FROM {{latest_core_lines}} i JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
)
SELECT site_id, bukrs, belnr, gjahr, buzei, column_name, 'changed' AS state, old_value, new_value,
    (count(*) FILTER (old_value IS NOT DISTINCT FROM new_value)
        OVER (PARTITION BY site_id, bukrs, belnr, gjahr, buzei))::INT AS unchanged_columns
FROM cells
QUALIFY old_value IS DISTINCT FROM new_value
UNION ALL
SELECT site_id, bukrs, belnr, gjahr, buzei, '*', 'absent', NULL, NULL, NULL
FROM {{latest_core_lines}} ANTI JOIN {{blue_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
