WITH delta AS (SELECT * FROM {{latest_core_lines}} WHERE extracted_at >= TIMESTAMP '2026-03-14'),
merged AS (
    SELECT site_id, gjahr, dmbtr, _imported_at = TIMESTAMP '2026-03-15 02:00:00' AS stamped
    FROM {{blue_lines}} ANTI JOIN delta USING (site_id, bukrs, belnr, gjahr, buzei)
    UNION ALL
    SELECT site_id, gjahr, dmbtr, true FROM delta
)
SELECT site_id, gjahr, count(*) AS row_count, count(*) FILTER (stamped) AS rows_stamped,
    coalesce(sum(dmbtr), 0)::DECIMAL(25, 2) AS total_amount
FROM merged
GROUP BY ALL
