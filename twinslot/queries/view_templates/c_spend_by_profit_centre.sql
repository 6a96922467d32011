-- Amount and number of postings per profit centre. A posting counts once for each validity period
-- of its centre; both sides are summed first and multiplied, so no pairs are formed.
CREATE VIEW spend_by_profit_centre AS
WITH postings AS (
    SELECT site_id, prctr, sum(dmbtr) AS amount, count(*) AS lines
    FROM {target_schema}.bseg
    GROUP BY site_id, prctr
),
centres AS (
    SELECT site_id, prctr, count(*) AS periods
    FROM {target_schema}.cepc
    GROUP BY site_id, prctr
)
SELECT
    site_id,
    prctr,
    CAST(amount * periods AS DECIMAL(25, 2)) AS total_amount,
    lines * periods AS posting_count
FROM postings
JOIN centres USING (site_id, prctr);
