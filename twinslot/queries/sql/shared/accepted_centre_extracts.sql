SELECT site_id, max(extract_id) AS extract_id
FROM {{validate_extracts}} v
WHERE table_name = 'CSKS'
GROUP BY site_id
HAVING arg_max(verdict, v.extract_id) = 'ok'
