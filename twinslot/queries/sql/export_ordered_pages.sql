SELECT site_id, bukrs, belnr, gjahr, buzei, earlier - earlier % 99 AS page_offset,
    (earlier % 99)::INT AS row_index, dmbtr, sgtxt
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY bukrs, belnr, gjahr, buzei) - 1
        AS earlier
    FROM {{blue_lines}}
)
