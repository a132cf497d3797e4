SELECT sales_order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(due_date, '%Y%m%d')::INT AS due_date_key,
       strftime(ship_date, '%Y%m%d')::INT AS ship_date_key
FROM order_header
