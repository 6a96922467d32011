SELECT site_id, table_name, target_slot, outcome, outcome = 'ready' AND NOT is_held AS created,
    api_changed, local_changed, CASE WHEN outcome = 'error' THEN 0 ELSE width END AS columns_count
FROM {{setup_outcomes}}
