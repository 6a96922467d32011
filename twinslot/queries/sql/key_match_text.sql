SELECT f.row_id, b.site_id, b.bukrs, b.belnr, b.gjahr, b.buzei,
    coalesce(f.bukrs = b.bukrs AND f.belnr = b.belnr, false) AS exact_match
FROM {{feed_with_key_texts}} f
JOIN {{blue_lines}} b
    ON f.site_id = b.site_id AND f.gjahr = b.gjahr AND f.buzei = b.buzei
    AND f.key_bukrs = trim(b.bukrs, {{white_space}})
    AND f.key_belnr = trim(b.belnr, {{white_space}})
