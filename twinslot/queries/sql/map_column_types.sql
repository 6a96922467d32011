WITH words AS (
    SELECT *, regexp_extract(type_original, '^[\pL0-9_]*') AS word,
        regexp_extract(substr(type_original, length(word) + 1), '^\([^)]*\)') AS sizes,
        try_cast(regexp_extract(sizes, '^\(\s*([+-]?[0-9]+)\s*\)$', 1) AS DOUBLE) AS width,
        CASE
            WHEN word IN ('', 'CLOB') THEN 'TEXT'
            WHEN word = 'NVARCHAR' THEN 'VARCHAR'
            WHEN word IN ('CHARACTER', 'NCHAR') THEN 'CHAR'
            WHEN word IN ('TINYINT', 'INT2') THEN 'SMALLINT'
            WHEN word = 'MEDIUMINT' THEN 'INTEGER'
            WHEN word = 'INT8' THEN 'BIGINT'
            WHEN word IN ('DECIMAL', 'DEC') THEN 'NUMERIC'
            WHEN word IN ('REAL', 'DOUBLE', 'FLOAT') THEN 'DOUBLE PRECISION'
            WHEN word IN ('DATE', 'DATETIME') THEN 'TIMESTAMP'
            WHEN word = 'BLOB' THEN 'BYTEA'
            WHEN word IN ('INTEGER', 'INT') AND sizes <> '' THEN
                CASE WHEN width <= 2 THEN 'SMALLINT' WHEN width > 4 THEN 'BIGINT' ELSE 'INTEGER' END
            ELSE word
        END AS mapped
    FROM (SELECT type_original, count(*) AS column_count FROM {{parse_table_definitions}} GROUP BY 1)
)
SELECT type_original,
    CASE WHEN mapped IN (
        'INTEGER', 'SMALLINT', 'BIGINT', 'TIMESTAMP', 'TEXT', 'DOUBLE PRECISION', 'BYTEA', 'BOOLEAN'
    ) THEN mapped ELSE mapped || sizes END AS type_target,
    column_count
FROM words
