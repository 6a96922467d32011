WITH sites AS (
    SELECT site_id FROM table_config JOIN {{parse_status_reports}} USING (site_id, table_name)
    WHERE table_name = 'BKPF' AND enabled AND setup_status NOT IN ('pending', 'blocked')
        AND is_latest AND status = 'OK'
    EXCEPT
    SELECT site_id FROM {{validate_extracts}} WHERE table_name = 'BKPF' AND verdict <> 'ok'
),
incoming AS (
    SELECT * FROM {{read_typed_pages}} JOIN sites USING (site_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, bukrs, belnr, gjahr ORDER BY extract_id DESC) = 1
)
SELECT * FROM {{blue_headers}} ANTI JOIN incoming USING (site_id, bukrs, belnr, gjahr)
UNION ALL
SELECT site_id, bukrs, belnr, gjahr, i.blart, i.budat, i.cpudt, i.aedat, i.waers, i.kursf, i.bktxt,
    CASE WHEN b.site_id IS NULL THEN 'core' ELSE b._source END, TIMESTAMP '2026-03-15 02:00:00'
FROM incoming i LEFT JOIN {{blue_headers}} b USING (site_id, bukrs, belnr, gjahr)
