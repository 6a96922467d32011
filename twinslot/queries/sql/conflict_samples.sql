WITH samples AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, extract_id ORDER BY row_id)::INT AS sample_no,
        greatest(count(*) OVER (PARTITION BY site_id, extract_id) - 5, 0) AS rows_not_shown
    FROM (SELECT DISTINCT * FROM bseg_feed)
    SEMI JOIN (FROM {{duplicate_gate}} WHERE verdict <> 'ok') USING (site_id, extract_id)
    QUALIFY sample_no <= 5
)
SELECT row_id, extract_id, sample_no, site_id, bukrs, belnr, gjahr, buzei,
    b.site_id IS NOT NULL AS "stored",
    CASE WHEN b.site_id IS NOT NULL THEN
        (i.hkont IS DISTINCT FROM b.hkont)::INT
        + (i.kostl IS DISTINCT FROM b.kostl)::INT
        + (i.prctr IS DISTINCT FROM b.prctr)::INT
        + (i.posid IS DISTINCT FROM b.posid)::INT
        + (i.shkzg IS DISTINCT FROM b.shkzg)::INT
        + (i.dmbtr IS DISTINCT FROM b.dmbtr)::INT
        + (i.sgtxt IS DISTINCT FROM b.sgtxt)::INT
    END AS columns_changed,
    rows_not_shown
FROM samples i LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
