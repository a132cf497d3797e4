SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id AS last_change_id
FROM current_headers
