SELECT site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei, count(*) AS group_size,
    concat_ws(',',
        CASE WHEN count(DISTINCT coalesce(bukrs::VARCHAR, 'None')) > 1 THEN 'bukrs' END,
        CASE WHEN count(DISTINCT coalesce(belnr::VARCHAR, 'None')) > 1 THEN 'belnr' END,
        CASE WHEN count(DISTINCT coalesce(gjahr::VARCHAR, 'None')) > 1 THEN 'gjahr' END,
        CASE WHEN count(DISTINCT coalesce(buzei::VARCHAR, 'None')) > 1 THEN 'buzei' END,
        CASE WHEN count(DISTINCT coalesce(hkont::VARCHAR, 'None')) > 1 THEN 'hkont' END,
        CASE WHEN count(DISTINCT coalesce(kostl::VARCHAR, 'None')) > 1 THEN 'kostl' END,
        CASE WHEN count(DISTINCT coalesce(prctr::VARCHAR, 'None')) > 1 THEN 'prctr' END,
        CASE WHEN count(DISTINCT coalesce(posid::VARCHAR, 'None')) > 1 THEN 'posid' END,
        CASE WHEN count(DISTINCT coalesce(shkzg::VARCHAR, 'None')) > 1 THEN 'shkzg' END,
        CASE WHEN count(DISTINCT coalesce(dmbtr::VARCHAR, 'None')) > 1 THEN 'dmbtr' END,
        CASE WHEN count(DISTINCT coalesce(sgtxt::VARCHAR, 'None')) > 1 THEN 'sgtxt' END
    ) AS differing_columns,
    differing_columns = '' AS identical
FROM {{feed_with_key_texts}}
GROUP BY site_id, extract_id, key_bukrs, key_belnr, key_gjahr, key_buzei
HAVING count(*) > 1
