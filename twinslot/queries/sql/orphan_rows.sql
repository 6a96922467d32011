SELECT site_id, kokrs, kostl, datbi, ktext, _source, _imported_at, extract_id
FROM csks
JOIN {{accepted_centre_extracts}} USING (site_id)
ANTI JOIN {{read_json_pages}} USING (site_id, extract_id, kokrs, kostl, datbi)
WHERE slot = 'blue'
