SELECT * FROM {{latest_side_lines}}
WHERE site_id IN (SELECT site_id FROM {{side_outcomes}} WHERE outcome = 'success')
