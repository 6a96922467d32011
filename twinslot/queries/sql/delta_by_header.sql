SELECT * EXCLUDE (_source, _imported_at)
FROM {{blue_lines}}
SEMI JOIN (FROM {{blue_headers}} WHERE cpudt >= '20260217') USING (site_id, bukrs, belnr, gjahr)
