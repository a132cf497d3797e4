SELECT l.change_id AS detail_change_id, h.change_id AS header_change_id, sales_order_detail_id,
       sales_order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key, customer_id,
       product_id, territory_id, order_qty, amount AS sales_amount
FROM line_changes l JOIN header_changes h USING (sales_order_id)
WHERE l.change_type = 'I' AND h.change_type = 'I'
  AND l.changed_at BETWEEN h.changed_at - INTERVAL 24 HOURS AND h.changed_at + INTERVAL 24 HOURS
