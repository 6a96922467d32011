WITH rebuilt AS (
    SELECT site_id, prctr, sum(dmbtr)::DECIMAL(25, 2) AS amount, count(*) AS postings
    FROM {{twice_merged_lines}} JOIN cepc USING (site_id, prctr)
    WHERE slot = 'blue'
    GROUP BY ALL
)
SELECT site_id, prctr, coalesce(posting_count, 0) AS old_count, coalesce(postings, 0) AS new_count,
    total_amount AS old_amount, amount AS new_amount
FROM {{view_spend_by_profit_centre}} FULL JOIN rebuilt USING (site_id, prctr)
