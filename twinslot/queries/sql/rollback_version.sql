SELECT site_id, bukrs, belnr, gjahr, buzei, hkont, kostl, prctr, posid, shkzg, dmbtr, sgtxt,
    slot AS served_slot
FROM bseg
WHERE slot = CASE WHEN site_id IN (SELECT site_id FROM {{stored_counts}} WHERE slot = 'green')
    THEN 'green' ELSE 'blue' END
