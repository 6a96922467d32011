WITH delivered AS (
    SELECT extract_id, page_offset, row_index, site_id,
        texts[list_position(names, 'bukrs')] AS bukrs,
        texts[list_position(names, 'belnr')] AS belnr,
        texts[list_position(names, 'gjahr')] AS gjahr,
        texts[list_position(names, 'blart')] AS blart,
        texts[list_position(names, 'budat')] AS budat,
        texts[list_position(names, 'cpudt')] AS cpudt,
        texts[list_position(names, 'aedat')] AS aedat,
        texts[list_position(names, 'waers')] AS waers,
        texts[list_position(names, 'kursf')] AS kursf,
        texts[list_position(names, 'bktxt')] AS bktxt,
        CASE WHEN regexp_full_match(gjahr, '[0-9]{1,9}') THEN gjahr::INT END AS fiscal_year,
        CASE WHEN regexp_full_match(budat, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND budat >= '0001'
            THEN try_cast(budat AS TIMESTAMP) END AS posted,
        CASE WHEN regexp_full_match(kursf, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(kursf AS DECIMAL(9, 5)) END AS rate
    FROM {{page_records}}
    WHERE table_name = 'BKPF'
)
SELECT extract_id, page_offset, row_index, site_id, bukrs, belnr, fiscal_year AS gjahr, blart,
    posted AS budat, cpudt, aedat, waers, rate AS kursf, bktxt,
    CASE
        WHEN bukrs IS NULL OR belnr IS NULL OR d.gjahr IS NULL THEN 'null_key'
        WHEN fiscal_year IS NULL OR (d.budat IS NOT NULL AND posted IS NULL)
            OR (d.kursf IS NOT NULL AND rate IS NULL) THEN 'bad_value'
        WHEN length(bukrs) > 4 OR length(belnr) > 10 OR length(blart) > 2 OR length(cpudt) > 8
            OR length(aedat) > 8 OR length(waers) > 5 THEN 'too_long'
    END AS fault
FROM delivered d
