SELECT 'prps' AS table_name, site_id, slot, posid AS code, '' AS datbi, '' AS kokrs,
    'core' AS _source, TIMESTAMP '2026-03-15 02:00:00' AS _imported_at
FROM prps
UNION ALL
SELECT 'cepc', site_id, slot, prctr, datbi, kokrs, _source, _imported_at FROM cepc
