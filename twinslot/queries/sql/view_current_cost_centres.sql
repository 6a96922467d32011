SELECT site_id, bukrs, kostl, datbi, posid
FROM csks JOIN prps USING (site_id, slot, bukrs)
WHERE slot = 'blue' AND datbi > '20260315'
