SELECT site_id, CASE WHEN _source = 'side' THEN 'side' ELSE 'rest' END AS subset,
    count(*) AS row_count, count(*) FILTER (_source IS NULL) AS unowned_rows,
    coalesce(sum(dmbtr), 0)::DECIMAL(25, 2) AS total_amount
FROM {{blue_lines}}
GROUP BY 1, 2
