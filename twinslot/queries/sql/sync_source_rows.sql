WITH synced AS (
    SELECT g.* FROM {{green_lines}} g LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE g._source = 'side' AND (b.site_id IS NULL OR b._source <> 'core')
)
SELECT * FROM {{blue_lines}} ANTI JOIN synced USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT * FROM synced
