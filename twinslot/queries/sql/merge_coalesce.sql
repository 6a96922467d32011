WITH history AS (
    SELECT * FROM {{blue_lines}}
    UNION ALL BY NAME
    SELECT * FROM bseg_feed SEMI JOIN {{blue_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
    WHERE origin = 'core'
)
SELECT site_id, bukrs, belnr, gjahr, buzei,
    any_value(hkont ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS hkont,
    any_value(kostl ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS kostl,
    any_value(prctr ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS prctr,
    any_value(posid ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS posid,
    any_value(shkzg ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS shkzg,
    any_value(dmbtr ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS dmbtr,
    any_value(sgtxt ORDER BY extracted_at DESC NULLS LAST, row_id DESC) AS sgtxt,
    max(_source) AS _source,
    CASE WHEN count(*) > 1 THEN TIMESTAMP '2026-03-15 02:00:00' ELSE max(_imported_at) END
        AS _imported_at
FROM history
GROUP BY site_id, bukrs, belnr, gjahr, buzei
