SELECT change_id, sales_order_id, sales_order_detail_id, product_id, order_qty
FROM line_changes
WHERE change_type = 'I' AND order_qty < 0
