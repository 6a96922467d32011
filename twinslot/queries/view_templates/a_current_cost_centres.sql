-- Each cost centre that is still valid, paired with every project element of its company.
-- A large company gives far more pairs than input rows, so its centres are dealt into lanes of
-- about 256 and each lane is joined with its own copy of the elements.
CREATE VIEW current_cost_centres AS
WITH centres AS (
    SELECT site_id, bukrs, kokrs, kostl, datbi
    FROM {target_schema}.csks
    WHERE datbi > :today
),
companies AS (
    SELECT site_id, bukrs, ceil(count(*) / 256) AS lanes
    FROM centres
    WHERE bukrs IS NOT NULL
    GROUP BY site_id, bukrs
),
centre_lanes AS (
    SELECT c.*, pmod(xxhash64(c.kokrs, c.kostl, c.datbi), k.lanes) AS lane
    FROM centres c
    JOIN companies k ON k.site_id <=> c.site_id AND k.bukrs <=> c.bukrs
),
element_lanes AS (
    SELECT p.site_id, p.bukrs, p.posid, explode(sequence(0, k.lanes - 1)) AS lane
    FROM {target_schema}.prps p
    JOIN companies k ON k.site_id <=> p.site_id AND k.bukrs <=> p.bukrs
)
SELECT /*+ MERGE(c) */ site_id, bukrs, c.kostl, c.datbi, e.posid
FROM centre_lanes c
JOIN element_lanes e USING (site_id, bukrs, lane);
