SELECT site_id, prctr, sum(dmbtr)::DECIMAL(25, 2) AS total_amount, count(*) AS posting_count
FROM bseg JOIN cepc USING (site_id, slot, prctr)
WHERE slot = 'blue'
GROUP BY ALL
