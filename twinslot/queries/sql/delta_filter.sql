SELECT site_id, bukrs, belnr, gjahr, blart, budat, cpudt, aedat, waers, kursf, bktxt,
    CASE WHEN delta <> '' THEN 'delta' ELSE 'full' END AS import_type
FROM {{blue_headers}} LEFT JOIN (FROM table_config WHERE table_name = 'BKPF') USING (site_id)
WHERE import_type = 'full' OR cpudt >= '20260217'
