WITH cleaned AS (
    SELECT * REPLACE (
        upper(trim(bukrs, {{white_space}})) AS bukrs, upper(trim(belnr, {{white_space}})) AS belnr)
    FROM {{keyed_feed}}
    WHERE origin = 'core'
)
SELECT site_id, bukrs, belnr, gjahr, buzei, hkont, kostl, prctr, posid, shkzg, dmbtr, sgtxt,
    'core' AS _source, TIMESTAMP '2026-03-15 02:00:00' AS _imported_at
FROM cleaned ANTI JOIN {{blue_lines}} USING (site_id, bukrs, belnr, gjahr, buzei)
WHERE bukrs <> '' AND belnr <> ''
QUALIFY row_number() OVER (
    PARTITION BY site_id, bukrs, belnr, gjahr, buzei ORDER BY extracted_at, row_id) = 1
