SELECT * FROM bseg_feed
WHERE bukrs IS NOT NULL AND belnr IS NOT NULL AND gjahr IS NOT NULL AND buzei IS NOT NULL
