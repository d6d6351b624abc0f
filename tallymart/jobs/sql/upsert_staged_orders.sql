SELECT * EXCLUDE (update_id, changed_at), update_id AS last_update_id FROM updated_orders
