SELECT DISTINCT *,
    coalesce(trim(bukrs, {{white_space}}), '') AS key_bukrs,
    coalesce(trim(belnr, {{white_space}}), '') AS key_belnr,
    coalesce(gjahr::VARCHAR, '') AS key_gjahr,
    coalesce(buzei::VARCHAR, '') AS key_buzei
FROM bseg_feed
