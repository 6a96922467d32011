WITH new_centres AS (
    SELECT site_id, kokrs, kostl, datbi, datab, bukrs, prctr, ktext
    FROM {{read_json_pages}} JOIN {{nightly_tables}} USING (site_id)
    WHERE table_name = 'CSKS' AND loads
    QUALIFY row_number() OVER (PARTITION BY site_id, kokrs, kostl, datbi ORDER BY extract_id DESC) = 1
),
old_centres AS (SELECT * EXCLUDE (slot, _source, _imported_at) FROM csks WHERE slot = 'blue'),
centres AS (
    FROM old_centres ANTI JOIN new_centres USING (site_id, kokrs, kostl, datbi)
    UNION ALL FROM new_centres
),
old_headers AS (SELECT * EXCLUDE (_source, _imported_at) FROM {{blue_headers}}),
headers AS (SELECT * EXCLUDE (_source, _imported_at) FROM {{nightly_import}}),
pairs AS (
    SELECT site_id, bukrs, kostl, datbi, posid
    FROM centres JOIN prps USING (site_id, bukrs)
    WHERE slot = 'blue' AND datbi > '20260315'
),
unchanged AS (
    SELECT 'bseg' AS view_name, site_id, to_json(r) AS content FROM bseg r WHERE slot = 'blue'
    UNION ALL SELECT 'cepc', site_id, to_json(r) FROM cepc r WHERE slot = 'blue'
    UNION ALL SELECT 'prps', site_id, to_json(r) FROM prps r WHERE slot = 'blue'
    UNION ALL
    SELECT 'spend_by_profit_centre', site_id, to_json(r) FROM {{view_spend_by_profit_centre}} r
),
earlier AS (
    FROM unchanged
    UNION ALL SELECT 'bkpf', site_id, to_json(r) FROM old_headers r
    UNION ALL SELECT 'csks', site_id, to_json(r) FROM old_centres r
    UNION ALL SELECT 'current_cost_centres', site_id, to_json(r) FROM {{view_current_cost_centres}} r
),
later AS (
    FROM unchanged
    UNION ALL SELECT 'bkpf', site_id, to_json(r) FROM headers r
    UNION ALL SELECT 'csks', site_id, to_json(r) FROM centres r
    UNION ALL SELECT 'current_cost_centres', site_id, to_json(r) FROM pairs r
),
stages AS (
    SELECT unnest(['before', 'rolled_back']) AS stage, * FROM earlier
    UNION ALL SELECT unnest(['imported', 'reimported']), * FROM later
)
SELECT stage, site_id, view_name, count(*) AS row_count, count(*) - count(known) AS rows_differing
FROM stages
LEFT JOIN (SELECT DISTINCT *, true AS known FROM earlier) USING (view_name, site_id, content)
GROUP BY ALL
