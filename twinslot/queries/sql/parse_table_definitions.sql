WITH pieces AS (
    SELECT def_id, site_id, table_name, unnest(listed) AS piece,
        generate_subscripts(listed, 1) AS piece_no
    FROM (SELECT *, string_split(definition, ',') AS listed FROM table_defs)
),
depths AS (
    SELECT *, coalesce(sum(length(replace(piece, ')', '')) - length(replace(piece, '(', ''))) OVER (
        PARTITION BY def_id ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS depth
    FROM pieces
),
entries AS (
    SELECT def_id, site_id, table_name, entry_no,
        upper(trim(string_agg(piece, ',' ORDER BY piece_no), {{white_space}})) AS entry
    FROM (
        SELECT *, count(*) FILTER (depth = 0) OVER (PARTITION BY def_id ORDER BY piece_no) AS entry_no
        FROM depths
    )
    GROUP BY def_id, site_id, table_name, entry_no
),
named AS (
    SELECT *, regexp_extract(entry, '^[^\t-\r\x{85}\pZ]*') AS column_name,
        trim(substr(entry, length(column_name) + 1), {{white_space}}) AS type_original
    FROM entries
)
SELECT def_id, row_number() OVER (PARTITION BY def_id ORDER BY entry_no)::INT AS ordinal,
    site_id, table_name, column_name, type_original
FROM named
WHERE type_original <> '' AND column_name NOT IN ('_SOURCE', '_IMPORTED_AT')
