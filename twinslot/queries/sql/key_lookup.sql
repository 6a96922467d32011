SELECT * FROM {{blue_lines}}
SEMI JOIN (FROM bseg_feed WHERE origin = 'side') USING (site_id, bukrs, belnr, gjahr, buzei)
