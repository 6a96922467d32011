SELECT row_number() OVER (ORDER BY row_count DESC, site_id, slot, table_name)::INT AS position, *
FROM {{stored_counts}}
QUALIFY position <= 20
