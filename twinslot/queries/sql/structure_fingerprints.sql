WITH listed AS (
    SELECT def_id,
        string_agg(column_name || ':' || type_original, ',' ORDER BY ordinal) AS declared,
        string_agg(column_name || ':' || type_target, ',' ORDER BY ordinal) AS held
    FROM {{typed_columns}}
    GROUP BY def_id
),
forms AS (
    SELECT def_id, k.site_id, k.table_name, unnest(['api', 'local']) AS form,
        unnest([declared, held]) AS column_text,
        unnest([keys_csv, coalesce(nullif(primary_key, ''), keys_csv)]) AS key_text
    FROM listed
    JOIN {{parse_key_payloads}} k USING (def_id)
    LEFT JOIN table_config c ON c.site_id = k.site_id AND c.table_name = upper(k.table_name)
),
hashed AS (
    SELECT *, sha256(concat('COLUMNS:', column_text, '|PRIMARY_KEYS:',
        CASE WHEN key_text = '' THEN 'NO_PRIMARY_KEY' ELSE array_to_string(list_sort(list_filter(
            [lower(trim(name, {{white_space}})) FOR name IN string_split(key_text, ',')],
            lambda name: name <> '')), ',') END)) AS fingerprint
    FROM forms
)
SELECT def_id, site_id, table_name, max(fingerprint) FILTER (form = 'api') AS fingerprint_api,
    max(fingerprint) FILTER (form = 'local') AS fingerprint_local
FROM hashed
GROUP BY ALL
