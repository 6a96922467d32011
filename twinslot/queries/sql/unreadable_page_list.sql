SELECT site_id, table_name, extract_id, page_offset FROM {{parsed_pages}} WHERE records IS NULL
