WITH steps AS (
    SELECT site_id, extracted_at, extract_id, origin,
        b.site_id IS NULL AND row_number() OVER loads = 1 AS is_new,
        CASE WHEN b.site_id IS NULL THEN first(origin) OVER loads ELSE b._source END AS held_by
    FROM (
        SELECT DISTINCT site_id, bukrs, belnr, gjahr, buzei, extracted_at, extract_id, origin
        FROM {{keyed_feed}}
    ) LEFT JOIN {{blue_lines}} b USING (site_id, bukrs, belnr, gjahr, buzei)
    WINDOW loads AS (
        PARTITION BY site_id, bukrs, belnr, gjahr, buzei ORDER BY extracted_at, extract_id, origin)
),
applied AS (
    SELECT site_id, extracted_at, extract_id, origin, count(*) AS key_count,
        count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (NOT is_new AND origin <> 'core' AND coalesce(held_by, 'core') = 'core')
            AS skipped
    FROM steps
    GROUP BY ALL
),
fetched AS (
    SELECT site_id, extracted_at, extract_id, origin, count(DISTINCT row_id) AS rows_fetched,
        count(DISTINCT row_id)
            FILTER (bukrs IS NULL OR belnr IS NULL OR gjahr IS NULL OR buzei IS NULL) AS rows_rejected
    FROM bseg_feed
    GROUP BY ALL
)
SELECT fetched.*, rows_fetched - rows_rejected - coalesce(key_count, 0) AS rows_superseded,
    coalesce(inserted, 0) AS rows_inserted,
    coalesce(key_count - inserted - skipped, 0) AS rows_updated,
    coalesce(skipped, 0) AS rows_skipped
FROM fetched LEFT JOIN applied USING (site_id, extracted_at, extract_id, origin)
