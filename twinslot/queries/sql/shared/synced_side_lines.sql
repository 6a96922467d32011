SELECT g.* FROM {{staged_lines}} g LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
WHERE g._source = 'side' AND (b.site_id IS NULL OR b._source <> 'core')
    AND g.site_id IN (SELECT site_id FROM {{side_outcomes}} WHERE outcome = 'success')
