WITH loaded AS (
    SELECT site_id, count(*) AS fetched, count(*) FILTER (g.site_id IS NULL) AS inserted,
        count(*) FILTER (g._source <> 'core') AS updated
    FROM {{accepted_side_lines}} LEFT JOIN {{green_lines}} g USING (site_id, bukrs, belnr, gjahr, buzei)
    GROUP BY site_id
),
copied AS (SELECT site_id, count(*) AS synced FROM {{synced_side_lines}} GROUP BY site_id)
SELECT site_id, outcome, coalesce(fetched, 0) AS keys_fetched,
    coalesce(inserted, 0) AS rows_inserted, coalesce(updated, 0) AS rows_updated,
    coalesce(fetched - inserted - updated, 0) AS rows_skipped, coalesce(synced, 0) AS rows_synced
FROM {{side_outcomes}} LEFT JOIN loaded USING (site_id) LEFT JOIN copied USING (site_id)
