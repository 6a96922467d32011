SELECT extract_id, page_offset, row_index, site_id,
    texts[list_position(names, 'kokrs')] AS kokrs,
    texts[list_position(names, 'kostl')] AS kostl,
    texts[list_position(names, 'datbi')] AS datbi,
    texts[list_position(names, 'datab')] AS datab,
    texts[list_position(names, 'bukrs')] AS bukrs,
    texts[list_position(names, 'prctr')] AS prctr,
    texts[list_position(names, 'ktext')] AS ktext,
    CASE
        WHEN kokrs IS NULL OR kostl IS NULL OR datbi IS NULL THEN 'null_key'
        WHEN length(kokrs) > 4 OR length(kostl) > 10 OR length(datbi) > 8 OR length(datab) > 8
            OR length(bukrs) > 4 OR length(prctr) > 10 THEN 'too_long'
    END AS fault
FROM {{page_records}}
WHERE table_name = 'CSKS'
