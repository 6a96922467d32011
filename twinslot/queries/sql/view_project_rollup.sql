WITH RECURSIVE elements AS (FROM prps WHERE slot = 'blue'),
below AS (
    SELECT site_id, posid AS top, posid, parent_posid AS top_parent FROM elements
    UNION
    SELECT b.site_id, b.top, e.posid, b.top_parent
    FROM below b JOIN elements e ON e.site_id = b.site_id AND e.parent_posid = b.posid
)
SELECT site_id, top AS posid, count(DISTINCT below.posid) AS subtree_size,
    coalesce(bool_or(below.posid = top_parent), false) AS in_cycle, count(buzei) AS posting_count,
    coalesce(sum(dmbtr), 0)::DECIMAL(25, 2) AS total_amount
FROM below LEFT JOIN {{blue_lines}} USING (site_id, posid)
GROUP BY site_id, top
