WITH synced AS (FROM {{synced_side_lines}})
SELECT * FROM {{blue_lines}} ANTI JOIN synced USING (site_id, bukrs, belnr, gjahr, buzei)
UNION ALL
SELECT * FROM synced
