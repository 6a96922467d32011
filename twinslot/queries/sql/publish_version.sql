SELECT site_id, bukrs, belnr, gjahr, blart, budat, cpudt, aedat, waers, kursf, bktxt,
    slot AS served_slot
FROM bkpf
WHERE slot = CASE WHEN site_id IN (SELECT site_id FROM {{stored_counts}} WHERE slot = 'blue')
    THEN 'blue' ELSE 'green' END
