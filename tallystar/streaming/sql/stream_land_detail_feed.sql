SELECT change_id, change_type, changed_at, received_at::DATE AS received_day,
       received_at > changed_at + INTERVAL 24 HOURS AS is_late, sales_order_id,
       sales_order_detail_id, amount AS line_total
FROM line_changes
